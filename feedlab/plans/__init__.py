"""Jobs: each public ``*_query(spark, base)`` reads the named tables under ``base`` and returns a DataFrame."""
