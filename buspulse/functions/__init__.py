"""Column expressions for JSON, timestamps, geospatial data, metrics and topic names."""
