"""Model pipelines, persistence and scoring helpers built on ``pyspark.ml``."""
