"""Loans and their drawings: XML import and export, validation and exposure reports."""
