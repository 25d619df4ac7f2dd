"""Preparation of text corpora and embeddings for model training."""
