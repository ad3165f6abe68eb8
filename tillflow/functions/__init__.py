"""Column expressions for parsing, normalisation, classification and exact monetary arithmetic."""
