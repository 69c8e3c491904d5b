"""Sources and sinks: raw delivered files, the clean Parquet table and its maintenance jobs."""
