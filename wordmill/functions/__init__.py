"""Column expressions: tokenizers, JSON text extraction, tweet parsing, hashing."""
