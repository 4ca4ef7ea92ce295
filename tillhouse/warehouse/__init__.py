"""Star schema construction and incremental maintenance."""
