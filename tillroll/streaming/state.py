"""Where streaming jobs keep the ids of the events they have seen."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillroll.functions.settings import settings

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = {
    _PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on the executors' disks, with a bounded part in memory.

    Spark's default holds the whole state in memory, and a set of ids grows
    with every event. A state store that the session names itself is left
    alone, and a checkpoint goes on with the one it was started with.
    """
    if spark.conf.get(_PROVIDER, None):
        yield
        return
    with settings(spark, _ON_DISK):
        yield
