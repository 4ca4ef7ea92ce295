"""Conversion of extracted values to raw-layer types, and audits of the resulting data loss."""
