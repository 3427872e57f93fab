"""Cross-validated learning on vessel feature tables with ``pyspark.ml``."""
