"""Load raw files into typed Parquet tables, quarantining records that fail schema validation."""
