"""Sources and sinks: the stored tables, fetched responses, saved CSV files."""
