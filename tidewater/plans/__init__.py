"""End-to-end queries over a folder of Parquet tables.

Every query is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs with explicit schemas and composes operators. Jobs that also
write outputs take the output folder from the session's checkpoint root.
"""
