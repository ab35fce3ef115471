"""Named jobs. Each takes ``(spark, root)``, reads the tables under ``root`` and returns a DataFrame."""
