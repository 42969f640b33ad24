"""Chat export files: parsing, ingestion, quality reports and incremental loads."""
