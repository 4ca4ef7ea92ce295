"""Readers and writers for Parquet extracts, CSV deliveries, databases and storage layers."""
