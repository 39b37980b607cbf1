"""Cardiac risk scoring on Spark: ingestion, modelling, streaming, reporting and monitoring."""
