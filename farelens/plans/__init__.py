"""End-to-end jobs over a folder of tables. Each job is ``(spark, data_dir) -> DataFrame``."""
