"""Report asset files (chart images) as a table."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.files import file_names, read_file


def read_assets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file under ``folder`` (recursively): name, size and bytes.

    ``name`` is the path relative to ``folder`` with ``/`` separators. The
    files are listed when this is called and read in parallel tasks, one at a
    time. Spark's own file scan would leave out empty files and those whose
    name begins with a dot or an underscore.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for names in batches:
            for name in names["name"]:
                content = read_file(folder, name)
                yield pd.DataFrame({"name": [name], "size": [len(content)], "content": [content]})

    names = spark.createDataFrame([(name,) for name in file_names(folder)], "name string")
    return names.repartition("name").mapInPandas(read, "name string, size bigint, content binary")
