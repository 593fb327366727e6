"""DataFrame operators: parsing, deduplication, aggregates, checks, sketches and JSON."""
