"""Entry points that run one job or query over a folder of Parquet input tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that write
(imports, published versions, reports) put their output under the session's shared
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""
