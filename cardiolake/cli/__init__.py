"""Command-line interface. Each command runs one job and takes its input and output paths as options."""
