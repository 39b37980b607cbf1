"""Prediction store maintenance: compaction, latest predictions, export and profiling."""
