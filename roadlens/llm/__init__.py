"""Text-corpus operators: deduplication, mixing, sharding, language, tokens, extraction and search."""
