"""Reading corpus tables and keeping intermediate tables in shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from polytally.session import work_dir

ROWS_AT_ONCE = 512
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders stored by the job that runs now, if it tidies up.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    The copy cuts the lineage: a lost executor costs a re-read, not a
    recomputation. The shuffle files behind it are released when it is written.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    made = _made.get()
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def tidied(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The job, which in the end deletes the tables that it stored on the way, but for those that its result reads."""

    @wraps(job)
    def run(spark: SparkSession, *args, **options) -> DataFrame:
        made: list[str] = []
        token = _made.set(made)
        try:
            result = job(spark, *args, **options)
        finally:
            _made.reset(token)
        needed = " ".join(result.inputFiles())
        for path in made:
            if path.rsplit("/", 1)[-1] not in needed:
                folder = spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        return result

    return run


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of ``ROWS_AT_ONCE`` rows: as Python objects, texts take
    several times their size, and a batch may hold thousands of them."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)
