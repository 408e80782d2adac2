"""Column expressions for parsing, rendering and XML."""
