"""Sources and sinks: Parquet study tables, delimited text, packed genotypes."""
