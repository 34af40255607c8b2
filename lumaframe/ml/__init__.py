"""``pyspark.ml`` stages that wrap the image operators for use in persistable pipelines."""
