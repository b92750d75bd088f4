"""The queries.  Each public query is a function ``(spark, data_dir, settings)``
that reads the raw tables under ``data_dir`` and returns a lazy DataFrame."""
