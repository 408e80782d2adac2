"""Readers for delimited text, XML documents, code lists and stored tables."""
