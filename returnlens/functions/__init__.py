"""Row-level and aggregate Spark column expressions."""
