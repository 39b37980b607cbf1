"""I/O for tables, incoming CSV files, message topics and the shared scratch directory."""
