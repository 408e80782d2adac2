"""Counterparty pipelines: XML exchange, register, nested records and identity."""
