"""Data sources and sinks: folders, tables, topics, databases and Avro files."""
