"""Jobs over a store folder: each takes ``(spark, folder)`` and returns a DataFrame."""
