"""Column expressions: text parsing and literal parsing, all native Spark functions."""
