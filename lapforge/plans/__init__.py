"""Query plans built from the operators: enrichment, reports, analyses."""
