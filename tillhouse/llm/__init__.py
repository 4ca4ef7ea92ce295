"""Training corpus preparation: fingerprinting, filtering, deduplication, pseudonymization, mixing and tokenization."""
