"""Published set results that follow changes of their input files.

The counts of every token in A and B are stored beside the published results.  When files are withdrawn or
replaced, only their old and their new lines are read: each token's counts change by the difference.  A
token leaves or enters the intersection and the difference as its counts reach or leave zero.

Every state of the counts is a version with a location of its own.  It becomes valid by its row in the
version log, which also names the change that led to it, so a change that is applied again after a stop
does nothing but publish the results once more.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.operators.setops import counts_tagged
from tallyset.operators.tokenize import SIDE, tokenize
from tallyset.plans.set_jobs import write_results
from tallyset.session import fresh_location
from tallyset.sources.text_files import check_output_location, input_locations

VERSIONS = "version INT, change STRING, location STRING"


def versions(spark: SparkSession, store: str) -> list:
    """The valid versions of the counts at ``store``, in order."""
    try:
        return sorted(spark.read.schema(VERSIONS).parquet(f"{store}/_versions").collect(), key=lambda v: v.version)
    except AnalysisException as err:  # nothing was published yet
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def read_version(spark: SparkSession, store: str, change: str | None = None) -> DataFrame:
    """``token, a_cnt, b_cnt`` after ``change``, or of the latest version."""
    found = [v for v in versions(spark, store) if change in (None, v.change)]
    if not found:
        raise ValueError(f"no counts are stored for {change or 'any change'!r} at {store!r}")
    return spark.read.parquet(found[-1].location)


def _side_counts(lines: DataFrame) -> DataFrame:
    tokens = tokenize(lines, keep=["collection"], byte_offset="byte_offset").withColumnRenamed("collection", SIDE)
    return counts_tagged(tokens.select("token", SIDE))


def _commit(counts: DataFrame, store: str, version: int, change: str) -> None:
    spark = counts.sparkSession
    location = f"{store}/{fresh_location(spark, 'counts').rsplit('/', 1)[-1]}"
    counts.write.parquet(location)
    spark.createDataFrame([(version, change, location)], VERSIONS).write.mode("append").parquet(f"{store}/_versions")


def publish(lines: DataFrame, store: str, outputs: dict[str, str], change: str = "first") -> None:
    """Publish the results named in ``outputs`` for collections A and B of ``lines``, and keep their counts at ``store``.

    ``lines`` has ``collection``, ``byte_offset`` and ``value``.  If the counts are stored already, only the
    results are written again.
    """
    spark = lines.sparkSession
    for location in outputs.values():
        check_output_location(location, [*input_locations(lines), store])
    if not versions(spark, store):
        _commit(_side_counts(lines), store, 0, change)
    write_results(read_version(spark, store), outputs)


def correct(store: str, change: str, before: DataFrame, after: DataFrame, outputs: dict[str, str]) -> None:
    """Correct the counts at ``store`` and the results in ``outputs`` for changed files.

    ``before`` has all lines that the changed files had, ``after`` those that they have now (none of a
    withdrawn file), both as for ``publish``.  ``change`` names the change: it is applied once, however
    often this is called.  Lines that were never counted make the job fail.
    """
    spark = before.sparkSession
    for location in outputs.values():
        check_output_location(location, [*input_locations(before, after), store])
    done = versions(spark, store)
    if not done:
        raise ValueError(f"nothing was published from {store!r}")
    if change not in [v.change for v in done]:
        gone = _side_counts(before).select("token", (-F.col("a_cnt")).alias("a_cnt"), (-F.col("b_cnt")).alias("b_cnt"))
        moved = spark.read.parquet(done[-1].location).unionByName(gone).unionByName(_side_counts(after))
        counts = moved.groupBy("token").agg(F.sum("a_cnt").alias("a_cnt"), F.sum("b_cnt").alias("b_cnt"))
        is_wrong = (F.col("a_cnt") < 0) | (F.col("b_cnt") < 0)
        unknown = F.raise_error(F.lit(f"change {change!r} takes away lines that were not counted"))
        counts = counts.withColumn("a_cnt", F.when(is_wrong, unknown).otherwise(F.col("a_cnt")))
        _commit(counts.where("a_cnt > 0 OR b_cnt > 0"), store, done[-1].version + 1, change)
    write_results(read_version(spark, store), outputs)


def changes_between(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """What two versions of the counts say about each token of the earlier one.

    Returns ``token``, its later ``a_cnt`` and ``b_cnt`` (0 if it is gone), and ``was_difference`` and
    ``is_difference``: whether it was, and is, in A and not in B.
    """
    now = later.select("token", F.col("a_cnt").alias("a_now"), F.col("b_cnt").alias("b_now"))
    both = earlier.join(now, "token", "left").fillna(0, ["a_now", "b_now"])
    return both.select(
        "token",
        F.col("a_now").alias("a_cnt"),
        F.col("b_now").alias("b_cnt"),
        (F.col("b_cnt") == 0).alias("was_difference"),
        ((F.col("a_now") > 0) & (F.col("b_now") == 0)).alias("is_difference"),
    )
