"""Column expressions for numeric, time, text, JSON and Avro values."""
