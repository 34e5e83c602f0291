"""Tables that a stream keeps current, resumed after any stop without loss.

The stream's own state holds the present value of every key, and each micro-batch
appends the rows that it changed. Values only move forward: counts grow, entries
are replaced by newer ones. So the table is each key's furthest value, and a batch
that is written again after a stop changes nothing.

A table lives in one folder on storage that all executors share: ``changes`` holds
its rows, ``progress`` what Spark records about the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, source: str, schema: StructType | str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The Parquet files at ``source`` (a folder or glob), in order of arrival, as a stream."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def add_changes(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").parquet(f"{folder}/changes")


def follow(keyed: DataFrame, folder: str, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Reads all that is available, adds the changed rows of each micro-batch, and stops.

    ``keyed`` is a streaming aggregation. A later call with the same ``folder``
    goes on where the last one ended. ``prepare`` may alter the rows to write;
    if it fails, the table stays as it was before the batch.
    """

    def add(batch: DataFrame, _: int) -> None:
        # The state has as many tasks as the session shuffles to; their few changed rows share files.
        add_changes(prepare(batch.repartition(1 + int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 32)), folder)

    writer = keyed.writeStream.outputMode("update").foreachBatch(add).trigger(availableNow=True)
    writer.option("checkpointLocation", f"{folder}/progress").start().awaitTermination()


def _missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def has_started(spark: SparkSession, folder: str) -> bool:
    """Whether a stream has ever written progress for this table."""
    try:
        return not spark.read.text(f"{folder}/progress/metadata").isEmpty()
    except AnalysisException as error:
        if _missing(error):
            return False
        raise


def changes(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """All rows ever added to the table; none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(f"{folder}/changes")
    except AnalysisException as error:
        if _missing(error):
            return spark.createDataFrame([], schema)
        raise
