"""Lap-timing analytics on Spark: one clean, enriched lap table from landed
calendar, lap and weather records, with reports and data-quality checks."""

__version__ = "0.1.0"
