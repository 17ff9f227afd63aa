"""Jobs and reports: runnable units that read the landed tables (or the
warehouse) and return DataFrames. Each takes ``(spark, source_dir)`` plus
keyword parameters with documented defaults."""
