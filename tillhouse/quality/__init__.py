"""Data quality checks, from the pre-load quality gate to audits of individual transactions."""
