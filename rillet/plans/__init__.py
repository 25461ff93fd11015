"""Jobs over the stored feeds. Each takes ``(spark, folder)``, where ``folder`` holds the
feeds as ``<name>.parquet``, and returns its result as a DataFrame."""
