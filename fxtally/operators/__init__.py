"""Domain-agnostic DataFrame operators: deduplication, lookup joins and ordering."""
