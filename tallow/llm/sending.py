"""Send objects of this package to executors that don't have the package installed."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def send(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object with its class."""
    return spark.sparkContext.broadcast([cloudpickle.dumps(value)])


def received(sent: Broadcast) -> Any:
    """The object in a task; all tasks of a worker process get the same one."""
    box = sent.value
    if len(box) == 1:
        box[:] = None, pickle.loads(box[0])
    return box[1]
