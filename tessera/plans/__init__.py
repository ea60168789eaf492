"""End-to-end jobs over a folder of tables; each takes ``(spark, tables_dir)``."""
