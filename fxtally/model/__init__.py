"""Data model: transforms raw rows into customers, rates and converted, historized transactions."""
