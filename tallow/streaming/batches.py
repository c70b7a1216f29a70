"""Idempotent per-micro-batch output folders.

Each micro-batch writes its rows to ``batch=<id>/attempt=<uuid>``.  A batch that
already has a committed attempt (``_SUCCESS``) is not written again, so replaying a
batch after a restart changes nothing, and nothing is ever deleted or overwritten.
Readers take one committed attempt per batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH = "batch="
_ATTEMPT = "attempt="


class BatchFolder:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.root}/{_BATCH}{batch_id:012d}"

    def _committed_attempts(self, batch_dir: str) -> list[str]:
        p = self._Path(batch_dir)
        if not self._fs.exists(p):
            return []
        found = []
        for st in self._fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith(_ATTEMPT) and self._fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                found.append(f"{batch_dir}/{name}")
        return sorted(found)

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write one batch unless it is already committed; returns whether it wrote."""
        batch_dir = self._batch_dir(batch_id)
        if self._committed_attempts(batch_dir):
            return False
        df.write.mode("errorifexists").format(self.fmt).save(f"{batch_dir}/{_ATTEMPT}{uuid.uuid4().hex}")
        return True

    def committed(self) -> dict[int, str]:
        """Batch id -> path of its chosen committed attempt."""
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return {}
        out = {}
        for st in self._fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith(_BATCH) and name[len(_BATCH):].isdigit():
                attempts = self._committed_attempts(f"{self.root}/{name}")
                if attempts:
                    out[int(name[len(_BATCH):])] = attempts[0]
        return out

    def read(self, schema) -> DataFrame:
        """All committed batches with a ``batch_id`` column (empty with ``schema`` if none)."""
        paths = self.committed()
        if not paths:
            return self.spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch=([0-9]+)/", 1).cast("long")
        df = self.spark.read.schema(schema).format(self.fmt).load(
            [path for _, path in sorted(paths.items())])
        return df.withColumn("batch_id", batch)
