"""End-to-end pipelines that chain several stages of the service."""
