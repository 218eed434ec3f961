"""Column expressions for parsing, rounding and strict casting of scalar values."""
