"""Query entry points: each function takes (spark, data_dir), reads the
tables it needs from ``data_dir`` and returns the result DataFrame lazily."""
