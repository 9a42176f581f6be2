"""Column expressions built only from Spark SQL built-ins, so they stay inside
whole-stage code generation and never cross into Python."""
