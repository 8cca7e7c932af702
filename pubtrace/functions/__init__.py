"""Column expressions: three-valued logic, registration-number rules, value parsing and formatting."""
