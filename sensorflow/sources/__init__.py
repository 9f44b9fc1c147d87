"""Sources: tables, text and CSV files, in-memory collections, Kafka topics and
landing folders, as batch or streaming DataFrames."""
