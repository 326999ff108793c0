"""Features, labels, classifiers and metrics on the gold catalogue (pyspark.ml)."""
