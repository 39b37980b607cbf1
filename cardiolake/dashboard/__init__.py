"""Datasets and filters for the clinical dashboard."""
