"""Loading, validating, profiling and converting delivered text files."""
