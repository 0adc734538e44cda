"""End-to-end jobs, from raw text ingestion to model training and auditing."""
