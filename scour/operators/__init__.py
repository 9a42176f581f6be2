"""Table-level operators: row filters with audit counts, and grouped reports."""
