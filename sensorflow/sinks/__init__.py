"""Sinks: labelled text, CSV tables with a declared schema, Redis hashes,
JDBC upserts and Kafka topics."""
