"""Compaction of the streaming batch logs into stored snapshots.

The union counts log grows by one folder per micro-batch, each holding
the new totals of the tokens that batch changed, and a reader folds the
whole log to get the current table.  Compaction folds the log once, up to
the last stored batch, and writes the result as a counts stage of sorted
``token<TAB>count`` lines.  A run record, appended after the lines are
written, commits the stage; a compaction that stops before its record
exists is never read.  Each compaction starts from the previous committed
one and folds only the batches after it, and readers take the latest
committed stage plus the batches stored since.

Batch folders are left in place: they may still be replayed by a
restarted stream, and removing them is a retention decision for whoever
owns the table.

The other streaming logs (the A - B membership and the first-seen state)
are latest-row-per-key logs too; `compact_log` folds any such log into a
Parquet snapshot in the same way, and their readers start from it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.plans.set_jobs import read_counts
from tallyset.sources.text_files import write_key_values
from tallyset.streaming.common import latest_per_key, read_log

COUNTS_SCHEMA = "token STRING, cnt BIGINT"
RUN_SCHEMA = (
    "run_id BIGINT, through_batch BIGINT, run_dir STRING, fmt STRING, "
    "started_at TIMESTAMP_NTZ, committed_at TIMESTAMP_NTZ"
)
TEXT_COUNTS = "text-counts"
PARQUET = "parquet"


def _runs_path(table: str) -> str:
    return f"{table}-compacted/_runs"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def latest_compaction(spark: SparkSession, table: str):
    """The committed compaction of ``table`` that reaches furthest, or None."""
    runs = read_log(spark, _runs_path(table), RUN_SCHEMA).drop("batch_id")
    return runs.orderBy(F.col("through_batch").desc(), F.col("committed_at").desc()).first()


def _snapshot(spark: SparkSession, run, schema: str) -> DataFrame:
    if run.fmt == TEXT_COUNTS:
        return read_counts(spark, run.run_dir)
    return spark.read.schema(schema).parquet(run.run_dir)


def folded_log(
    spark: SparkSession, table: str, schema: str, keys: Sequence[str], through: int | None = None
) -> DataFrame:
    """The latest row of each key as of batch ``through`` (all stored batches when None).

    Starts from the latest committed compaction that does not reach past
    ``through`` and folds only the batches stored after it.
    """
    cols = [f.strip().split(" ")[0] for f in schema.split(",")]
    log = read_log(spark, table, schema)
    if through is not None:
        log = log.where(F.col("batch_id") <= through)
    base = latest_compaction(spark, table)
    if base is not None and (through is None or base.through_batch <= through):
        snapshot = _snapshot(spark, base, schema).select(*cols).withColumn("batch_id", F.lit(base.through_batch).cast("int"))
        log = snapshot.unionByName(log.where(F.col("batch_id") > base.through_batch).select(*cols, "batch_id"))
    return latest_per_key(log.select(*cols, "batch_id"), list(keys)).select(*cols)


def folded_counts(spark: SparkSession, table: str, through: int | None = None) -> DataFrame:
    """``token, cnt`` of the union counts log as of batch ``through``, from the latest compaction on."""
    return folded_log(spark, table, COUNTS_SCHEMA, ["token"], through)


def _compact(spark: SparkSession, table: str, schema: str, keys: Sequence[str], fmt: str, num_shards: int | None):
    """Write a new snapshot when batches were stored since the last one; return the run that is current."""
    last = read_log(spark, table, schema).agg(F.max("batch_id")).first()[0]
    base = latest_compaction(spark, table)
    if last is None or (base is not None and last <= base.through_batch):
        return base
    started = _now()
    run_id = uuid.uuid4().int >> 65
    run_dir = f"{table}-compacted/run-{run_id}"
    folded = folded_log(spark, table, schema, keys, last)
    if fmt == TEXT_COUNTS:
        write_key_values(folded, run_dir, "cnt", num_shards)
    else:
        folded.write.parquet(run_dir)
    record = spark.createDataFrame([(run_id, int(last), run_dir, fmt, started, _now())], RUN_SCHEMA)
    record.write.mode("append").parquet(_runs_path(table))
    return latest_compaction(spark, table)


def compact_log(spark: SparkSession, table: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Fold a latest-row-per-key log into a new committed Parquet snapshot and return its rows."""
    run = _compact(spark, table, schema, keys, PARQUET, None)
    return spark.createDataFrame([], schema) if run is None else _snapshot(spark, run, schema)


def compact_union_counts(spark: SparkSession, table: str, num_shards: int | None = None) -> DataFrame:
    """Fold the union counts log of ``table`` into a new committed counts stage and return it.

    The stage holds every token's total as of the last batch stored when
    the compaction started.  With nothing new since the last compaction,
    that compaction is returned as it is.
    """
    run = _compact(spark, table, COUNTS_SCHEMA, ["token"], TEXT_COUNTS, num_shards)
    return spark.createDataFrame([], COUNTS_SCHEMA) if run is None else _snapshot(spark, run, COUNTS_SCHEMA)
