"""Structured Streaming forms of the order-sensitive operators, with their
state kept in the query checkpoint."""
