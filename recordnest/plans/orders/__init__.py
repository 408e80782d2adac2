"""Customers and their orders: nesting and rendering applied to tables without a declared schema."""
