"""Feature recipes and ridge regression as `pyspark.ml` stages, supporting pipelines, tuning and persistence."""
