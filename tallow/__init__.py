"""tallow: Spark-native jobs for card fraud profiles, song charts, listener targeting
and post-author classification.

Every job is a plain ``DataFrame -> DataFrame`` plan built from Spark SQL, Structured
Streaming and Spark ML.  ``tallow.jobs`` holds entry points that read a folder of
Parquet input tables; ``tallow.plans`` holds the plans themselves; ``tallow.operators``
and ``tallow.functions`` hold the reusable operators and column expressions.
"""

__version__ = "0.1.0"
