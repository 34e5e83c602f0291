"""Learning gender and origins from the spelling of a first name.

Both models are count tables built with Spark aggregations and applied with
joins, with "most specific evidence first" backoff over spelling features:

    level 0: the whole (trimmed, lower-cased) name
    level 1..3: its last 3, 2 and 1 characters
    level 4: nothing (the overall counts)

A name is predicted from the most specific level for which training lines
exist. Training, prediction and evaluation are distributed: feature counts
are a partial aggregation, and names meet the count table through a join on
``(level, feature)`` whose small side is broadcast behind a size check. The
overall counts are one value and take no part in the join.

Gender: lines whose ``line_id`` is divisible by 10 are held out and only
used to measure accuracy; every other labelled line trains the model.
Origins: names that are listed without any origin get the most frequent
origins of their closest evidence (up to three suggestions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polytally.functions import text as T
from polytally.operators import values as V
from polytally.operators.joins import broadcast_if_small
from polytally.plans import lines as L
from polytally.session import checkpoint_root, work_dir
from polytally.sources.register import register_lines
from polytally.sources.stored import written

BAD = V.BAD
SUFFIX_LENGTHS = (3, 2, 1)
HOLDOUT_MODULUS = 10
OVERALL = len(SUFFIX_LENGTHS) + 1
LEVEL_NAMES = ("name", "suffix3", "suffix2", "suffix1", "overall")


def normalized_name(c: Column | str) -> Column:
    """Trimmed of Unicode white space and lower-cased."""
    return F.lower(T.trim_unicode_space(F.coalesce(T._col(c), F.lit(""))))


def spelling_features(name: Column | str) -> Column:
    """``array<struct<level:int, feature:string>>`` of a normalized name (see the module docstring)."""
    n = T._col(name)
    feats = [F.struct(F.lit(0).alias("level"), n.alias("feature"))]
    for i, k in enumerate(SUFFIX_LENGTHS, start=1):
        feats.append(F.struct(F.lit(i).alias("level"), F.substring(n, -k, k).alias("feature")))
    feats.append(F.struct(F.lit(OVERALL).alias("level"), F.lit("").alias("feature")))
    return F.array(*feats)


def _with_features(df: DataFrame, name: str = "name") -> DataFrame:
    others = [c for c in df.columns]
    return df.select(*others, F.explode(spelling_features(F.col(name))).alias("f")).select(
        *others, F.col("f.level").alias("level"), F.col("f.feature").alias("feature")
    )


def closest_evidence(names: DataFrame, evidence: DataFrame) -> DataFrame:
    """Each ``name`` with the ``found`` value and ``level`` of the most specific
    feature in ``evidence`` (``level, feature, found``); none without any evidence.

    ``evidence`` should be materialized: it is read for the size check, the
    overall value and the join."""
    overall = evidence.where(F.col("level") == OVERALL).select(F.struct("level", "found")).scalar()
    features = V.keep_where(_with_features(names.select("name")), F.col("level") < OVERALL)
    specific = broadcast_if_small(evidence.where(F.col("level") < OVERALL))
    joined = features.join(specific, ["level", "feature"], "left")
    best = F.min(F.when(F.col("found").isNotNull(), F.struct("level", "found")))
    closest = joined.groupBy("name").agg(best.alias("best")).withColumn("best", F.coalesce("best", overall))
    return closest.where(F.col("best").isNotNull()).select("name", "best.level", "best.found")


# ------------------------------------------------------------------ gender


def labelled_names(lines: DataFrame) -> DataFrame:
    """``line_id, name, gender`` of single-gender lines (name normalized); fails on short lines."""
    recs = V.to_records(lines, {"name": L.NAME, "genders": L.GENDERS}, keep=("line_id",))
    lab = recs.select("line_id", normalized_name("name").alias("name"), L.gender_label("genders").alias("gender"), BAD)
    kept = V.keep_where(lab, F.col(BAD) | F.col("gender").isNotNull())
    return V.fail_if_flagged(kept, L.SHORT_FOR_GENDERS)


def is_holdout(line_id: Column | str) -> Column:
    return F.pmod(T._col(line_id), F.lit(HOLDOUT_MODULUS)) == 0


def train_gender_counts(training: DataFrame) -> DataFrame:
    """``level, feature, male, female``: label counts per spelling feature."""
    feats = _with_features(V.keep_where(training, F.col("name") != ""))
    return feats.groupBy("level", "feature").agg(
        F.count(F.when(F.col("gender") == "male", F.lit(1))).alias("male"),
        F.count(F.when(F.col("gender") == "female", F.lit(1))).alias("female"),
    )


def predict_gender(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name, gender`` for every distinct ``name``: the majority label of the most
    specific feature with training evidence (ties go to the overall majority).

    ``counts`` should be materialized, as in :func:`closest_evidence`."""
    evidence = counts.select("level", "feature", F.struct("male", "female").alias("found"))
    majority = counts.where(F.col("level") == OVERALL).select(F.col("male") > F.col("female")).scalar()
    best = closest_evidence(names.select("name").distinct(), evidence)
    male = (F.col("found.male") > F.col("found.female")) | (
        (F.col("found.male") == F.col("found.female")) & majority
    )
    return best.select("name", F.when(male, "male").otherwise("female").alias("gender"))


def gender_model(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(predictions, accuracy)`` for every distinct normalized non-empty name of ``lines``.

    ``accuracy`` is one row (``check_lines``, ``correct``, ``accuracy``) over
    the held-out lines, whose labels never reach training.
    """
    labelled = labelled_names(lines)
    training = labelled.where(~is_holdout("line_id"))
    check = labelled.where(is_holdout("line_id"))
    counts = train_gender_counts(training).checkpoint()
    all_names = lines.select(normalized_name(F.get(T.leading_fields("value", ";", 1), 0)).alias("name"))
    names = V.keep_where(all_names, F.col("name") != "")
    # Read twice: for the accuracy and as the result.
    predictions = predict_gender(names, counts).checkpoint()
    scored = V.keep_where(check, F.col("name") != "").join(
        predictions.withColumnRenamed("gender", "predicted"), "name"
    )
    accuracy = scored.agg(
        F.count(F.lit(1)).alias("check_lines"),
        F.count(F.when(F.col("predicted") == F.col("gender"), F.lit(1))).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("check_lines"))
    return predictions, accuracy


def gender_from_name(spark: SparkSession, tables_dir: str, metrics_path: str | None = None) -> DataFrame:
    """``name, gender`` predicted from spelling for every name in the visible lines.

    The held-out accuracy is stored in a new folder, by default in the session's
    checkpoint folder."""
    checkpoint_root(spark)
    predictions, accuracy = gender_model(register_lines(spark, tables_dir, ("line_id",)))
    written(accuracy, metrics_path or work_dir(spark, "gender-accuracy"))
    return predictions


# ------------------------------------------------------------------ origins


def origin_evidence(lines: DataFrame) -> DataFrame:
    """``name, origin``: one row per (normalized name, folded origin key) of a line listing origins."""
    recs = V.to_records(lines, {"name": L.NAME, "origins": L.ORIGINS})
    keys = F.array_distinct(
        F.filter(F.transform(L.origins_list("origins"), lambda e: T.fold_key(e)), lambda k: k != "?")
    )
    arr = F.when(F.col(BAD), F.array(F.lit(None).cast("string"))).otherwise(keys)
    ev = recs.select(normalized_name("name").alias("name"), BAD, F.explode(arr).alias("origin"))
    return V.fail_if_flagged(ev, L.SHORT_FOR_ORIGINS)


def names_without_origins(lines: DataFrame) -> DataFrame:
    """Distinct normalized non-empty names of lines that list no origin (``n_origins`` 0)."""
    recs = V.to_records(lines, {"name": L.NAME, "origins": L.ORIGINS})
    per_line = recs.select(
        normalized_name("name").alias("name"), BAD, V.value_count(L.origins_list("origins")).alias("n")
    )
    none = V.keep_where(per_line, ~F.col(BAD) & (F.col("n") == 0) & (F.col("name") != ""))
    return none.select("name").distinct()


def suggest_origins(targets: DataFrame, evidence: DataFrame, k: int = 3) -> DataFrame:
    """``name, rank, origin, score, evidence``: up to ``k`` origins per target name.

    ``score`` is the origin's share of its evidence group; ``evidence`` says
    which spelling level was used. The best origins of every feature are stored
    in the checkpoint folder as one short list each.
    """
    counts = _with_features(V.keep_where(evidence, F.col("name") != "")).groupBy("level", "feature", "origin").agg(
        F.count(F.lit(1)).alias("n")
    )
    group = Window.partitionBy("level", "feature")
    ranked = (
        counts.withColumn("score", F.col("n") / F.sum("n").over(group))
        .withColumn("rank", F.row_number().over(group.orderBy(F.col("n").desc(), F.col("origin"))))
        .where(F.col("rank") <= k)
    )
    lists = ranked.groupBy("level", "feature").agg(F.collect_list(F.struct("rank", "origin", "score")).alias("found"))
    closest = closest_evidence(targets, lists.checkpoint())
    names = F.array(*[F.lit(n) for n in LEVEL_NAMES])
    return closest.select("name", "level", F.inline("found")).select(
        "name",
        "rank",
        "origin",
        "score",
        F.element_at(names, F.col("level") + 1).alias("evidence"),
    )


def origin_from_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested origins for names listed without any, learned from names that list some."""
    checkpoint_root(spark)
    lines = register_lines(spark, tables_dir, ())
    return suggest_origins(names_without_origins(lines), origin_evidence(lines))
