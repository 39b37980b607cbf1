"""CSV ingestion: typed records, rejected lines and data quality audits for each batch."""
