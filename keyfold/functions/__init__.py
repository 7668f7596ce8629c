"""Column expressions for aggregates, arrays, records, text and user-defined functions."""
