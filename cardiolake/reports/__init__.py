"""Reporting service responses: listings, statistics and the risk summary."""
