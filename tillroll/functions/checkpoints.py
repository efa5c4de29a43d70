"""Cutting lineage at a table that every executor can read again."""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    The folder is the one Spark was started with (``spark.checkpoint.dir``).
    Only where none is set, a folder inside the warehouse is used, which the
    driver and the executors share as well. Later reads survive the loss of
    any executor and never evaluate ``df`` again.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return df.checkpoint()
