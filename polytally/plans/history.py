"""Past states of the typed register, with their periods of validity.

The records of one name are a series in time, and a single name may hold much of
the table. Windows over a whole name would put it into one task, so neighbours are
found per name and day first; only the first and last row of each day are then
compared across days (a name has as many of those as there are days).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polytally.session import work_dir
from polytally.sources.register import name_records
from polytally.sources.stored import written


def with_neighbour(rows: DataFrame, key: str, at: str, value: Column, out: str, ahead: bool = False) -> DataFrame:
    """``rows`` with ``out``: ``value`` of the row before (or ``ahead``) with the same ``key``, in order of time ``at``.

    Null where there is none. ``at`` tells the rows of a key apart, and ``value``
    is never null. No task gets more of a key than one day's rows.
    """
    days = rows.withColumn("_value", value).withColumn("_day", F.to_date(at))
    step = F.lead if ahead else F.lag
    day = Window.partitionBy(key, "_day").orderBy(at)
    inside = days.withColumn("_near", step("_value").over(day))
    edge = F.min_by("_value", at) if ahead else F.max_by("_value", at)
    edges = days.groupBy(key, "_day").agg(edge.alias("_edge"))
    edges = edges.withColumn("_far", step("_edge").over(Window.partitionBy(key).orderBy("_day"))).drop("_edge")
    return inside.join(edges, [key, "_day"]).withColumn(out, F.coalesce("_near", "_far")).drop("_value", "_day", "_near", "_far")


def with_last_known(rows: DataFrame, key: str, at: str, order: list[str], value: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the last non-null ``value`` of the same ``key`` up to each row.

    Rows go by time ``at``, then by ``order``. As in :func:`with_neighbour`, no
    task gets more of a key than one day's rows."""
    days = rows.withColumn("_day", F.to_date(at))
    so_far = Window.partitionBy(key, "_day").orderBy(at, *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = days.withColumn("_near", F.last(value, ignorenulls=True).over(so_far))
    ends = days.groupBy(key, "_day").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(at, *order))).alias("_end"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("_far", F.last("_end", ignorenulls=True).over(before)).drop("_end")
    return inside.join(ends, [key, "_day"]).withColumn(out, F.coalesce("_near", "_far")).drop("_day", "_near", "_far")


def periods(records: DataFrame) -> DataFrame:
    """``name, genders, origins, valid_from, valid_to`` of every state (see :func:`register_history`)."""
    state = F.struct("genders", "origins")
    named = records.where(F.col("name").isNotNull())
    states = named.groupBy("name", "updated_at").agg(F.max_by(state, "record_id").alias("state"))
    compared = with_neighbour(states, "name", "updated_at", F.col("state"), "before")
    # A null "before" has no state; states may hold null lists, which equal each other.
    changes = compared.where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
    starts = changes.select("name", "state.genders", "state.origins", F.col("updated_at").alias("valid_from"))
    return with_neighbour(starts, "name", "valid_from", F.col("valid_from"), "valid_to", ahead=True)


def register_history(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """``name, genders, origins, valid_from, valid_to``: every state a name had in the typed register.

    Names compare as written. Of records with equal times the greatest
    ``record_id`` counts. Consecutive records with the same lists are one period,
    which ends where the next one begins; the current one has no end. A state that
    comes back starts a new period. A null list differs from an empty one. The
    table is stored in a new folder, by default in the session's checkpoint folder.
    """
    columns = ["name", "genders", "origins", "valid_from", "valid_to"]
    history = periods(name_records(spark, tables_dir)).select(*columns)
    return written(history, output_path or work_dir(spark, "register-history"))


# ------------------------------------------------------------ reference SQL

REGISTER_HISTORY_SQL = """
WITH s AS (SELECT name, updated_at, arg_max({'g': genders, 'o': origins}, record_id) AS state
           FROM name_records WHERE name IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, lag(state) OVER w AS before, row_number() OVER w AS nr FROM s WINDOW w AS (PARTITION BY name ORDER BY updated_at)),
c AS (SELECT * FROM p WHERE nr = 1 OR state IS DISTINCT FROM before)
SELECT name, state.g AS genders, state.o AS origins, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY name ORDER BY updated_at) AS valid_to
FROM c ORDER BY 1, 4
"""
