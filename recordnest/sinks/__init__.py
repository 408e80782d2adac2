"""Writers for text, XML and Parquet outputs."""
