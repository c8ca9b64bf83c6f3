"""Hourly token counts per collection in event time, dropping rows that arrive too late.

Windows are UTC hours of ``written_at``.  A row is late when its window
ended at least ``allowed`` (two hours) before the watermark it meets,
where the watermark of a row is the greatest ``written_at`` among rows
that arrived strictly before it.  Each micro-batch:

1. takes the watermark reached by earlier batches from the progress log,
2. finds for each window the arrival after which its rows are late (the
   first arrival of a row written late enough to close the window), so
   that lines are not ordered or moved by their arrival,
3. stores the counts of its non-late rows per window, collection and token,
   apart for windows that lie in this batch as a whole and for those that
   share their rows with other batches,
4. emits, once, the windows that no later row can change any more
   (window end at or before the new watermark minus ``allowed``); only
   shared windows are summed for it, over the batches that can have them,
5. records its watermark last, so a replayed batch sees the same start.

Arrival times are assumed to grow from one micro-batch to the next, as
they do for a source read in arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from tallyset.functions.times import wall_clock
from tallyset.operators.running import max_before
from tallyset.operators.tokenize import tokenize
from tallyset.streaming.common import read_log, write_batch

ALLOWED = dt.timedelta(hours=2)
COUNT_SCHEMA = "window_start TIMESTAMP_NTZ, collection STRING, token STRING, cnt BIGINT"
#: ``rows_in`` is a folder level of the log: ``one_batch`` or ``several`` (which may turn out to be one).
LOG_SCHEMA = f"{COUNT_SCHEMA}, rows_in STRING"

HOURLY_TOKEN_COUNTS_SQL = r"""
WITH arrivals AS (SELECT ingested_at, max(written_at) AS m FROM text_lines GROUP BY ingested_at),
wm AS (SELECT ingested_at, max(m) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
       FROM arrivals),
kept AS (
  SELECT l.collection, date_trunc('hour', l.written_at) AS window_start,
         CASE WHEN l.byte_offset = 0 AND starts_with(l.value, chr(65279)) THEN substr(l.value, 2) ELSE l.value END AS text
  FROM text_lines l JOIN wm USING (ingested_at)
  WHERE wm.w IS NULL OR date_trunc('hour', l.written_at) + INTERVAL 1 HOUR > wm.w - INTERVAL 2 HOUR),
t AS (SELECT window_start, collection, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM kept)
SELECT window_start, collection, token, count(*) AS cnt FROM t GROUP BY ALL
"""


def arrival_bounds(batch: DataFrame, allowed: dt.timedelta = ALLOWED) -> DataFrame:
    """``batch`` as far as `window_cutoffs` needs it: the last ``written_at`` and first ``ingested_at`` of each hour."""
    hours = [F.date_trunc("hour", F.col("written_at")), F.date_trunc("hour", F.col("written_at") - F.lit(allowed))]
    bounds = batch.groupBy(*(hour.alias(name) for hour, name in zip(hours, ("written", "closes"), strict=True)))
    return bounds.agg(F.max("written_at").alias("written_at"), F.min("ingested_at").alias("ingested_at")).drop("written", "closes")


def window_cutoffs(batch: DataFrame, allowed: dt.timedelta = ALLOWED) -> DataFrame:
    """One row per hour of event time: ``window_start``, ``cutoff`` and ``reached``.

    Rows of the window are late if they arrived after ``cutoff``: the first arrival of a row written ``allowed``
    or more after the window's end (NULL if there is none).  ``reached`` is the greatest ``written_at`` of the window.
    """
    hour = lambda time: F.date_trunc("hour", time).cast("timestamp_ntz")
    times = batch.groupBy(hour(F.col("written_at")).alias("window_start"), hour(F.col("written_at") - F.lit(allowed)).alias("closes")).agg(
        F.min("ingested_at").alias("arrived"), F.max("written_at").alias("reached")
    )
    # A row closes the windows that start before the hour `closes`.  Times are counted backwards from a fixed
    # one, so that the earliest arrival among later hours is a running maximum.
    back = lambda column: wall_clock(dt.datetime(1970, 1, 1)) - F.col(column)
    windows = times.groupBy("window_start").agg(F.max("reached").alias("reached"))
    marks = times.select(back("closes").alias("hour"), back("arrived").alias("first")).unionByName(
        windows.select(back("window_start").alias("hour"), F.lit(None).alias("first"))
    )
    # There are as many rows as hours, so one task does.
    first = max_before(marks, "hour", "first", "first", parts=1)
    cutoffs = first.select("hour", (wall_clock(dt.datetime(1970, 1, 1)) - F.col("first")).alias("cutoff"))
    return windows.withColumn("hour", back("window_start")).join(cutoffs, "hour").select("window_start", "cutoff", "reached")


def window_counts(batch: DataFrame, cutoffs: DataFrame, start: dt.datetime | None, allowed: dt.timedelta = ALLOWED) -> DataFrame:
    """Counts of the non-late rows per hour window, collection and token.

    ``cutoffs`` are those of `window_cutoffs`, ``start`` is the watermark reached before this batch.
    """
    open_windows = cutoffs.select("window_start", "cutoff")
    if start is not None:
        open_windows = open_windows.where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") > wall_clock(start - allowed))
    rows = batch.withColumn("window_start", F.date_trunc("hour", F.col("written_at")).cast("timestamp_ntz"))
    # One row per hour is small beside the lines, which stay where they are.
    kept = rows.join(F.broadcast(open_windows), "window_start").where("ingested_at <= coalesce(cutoff, ingested_at)")
    toks = tokenize(kept, keep=["window_start", "collection"], byte_offset="byte_offset")
    return toks.groupBy("window_start", "collection", "token").agg(F.count(F.lit(1)).alias("cnt"))


def _ends_by(edge: dt.datetime) -> Column:
    return F.col("window_start") <= wall_clock(edge - dt.timedelta(hours=1))


def _write_counts(df: DataFrame, counts: str, batch_id: int, start: dt.datetime | None, reached: dt.datetime | None) -> None:
    """Store a batch's window counts under ``batch_id=<n>``, those of windows that no other batch has on their own."""
    # Earlier rows were written by `start`, and later ones are late for a window that ends `ALLOWED` before `reached`.
    whole = _ends_by(reached - ALLOWED) if reached else F.lit(False)
    if start is not None:
        whole = whole & (F.col("window_start") > wall_clock(start))
    marked = df.withColumn("rows_in", F.when(whole, "one_batch").otherwise("several"))
    ordered = marked.sortWithinPartitions("rows_in", "window_start")
    ordered.write.mode("overwrite").partitionBy("rows_in").parquet(f"{counts}/batch_id={batch_id}")


def _summed(log: DataFrame) -> DataFrame:
    """Counts per window, collection and token; windows that lie in one batch are complete as they are stored."""
    columns = ["window_start", "collection", "token", "cnt"]
    shared = log.where("rows_in = 'several'").groupBy(*columns[:3]).agg(F.sum("cnt").alias("cnt"))
    return log.where("rows_in = 'one_batch'").select(columns).unionByName(shared)


def start_hourly_counts(
    lines: DataFrame, counts: str, emitted: str, progress: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = read_log(spark, progress, "wm TIMESTAMP_NTZ").where(F.col("batch_id") < batch_id)
        start = prior.agg(F.max("wm")).first()[0]
        # A few rows per hour, so the lines are read once for them and once more for the counts.
        bounds = arrival_bounds(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            reached = bounds.agg(F.max("written_at")).first()[0]
            new_wm = max((w for w in (start, reached) if w is not None), default=None)
            _write_counts(window_counts(batch, window_cutoffs(bounds), start), counts, batch_id, start, new_wm)
        finally:
            bounds.unpersist()
        if new_wm is not None:
            closing, first = _ends_by(new_wm - ALLOWED), 0
            if start is not None:
                closing = closing & ~_ends_by(start - ALLOWED)
                # Batches that had not come as far as the oldest open window have no rows to add.
                open_since = wall_clock(start - ALLOWED - dt.timedelta(hours=1))
                first = prior.where(F.col("wm") > open_since).agg(F.min("batch_id")).first()[0]
            # Windows that an earlier batch had to itself were emitted with it.
            shared_before = F.col("batch_id").between(first, batch_id - 1) & (F.col("rows_in") == "several")
            log = read_log(spark, counts, LOG_SCHEMA).where(shared_before | (F.col("batch_id") == batch_id))
            write_batch(_summed(log.where(closing)), emitted, batch_id)
        spark.createDataFrame([(new_wm,)], "wm TIMESTAMP_NTZ").write.mode("overwrite").parquet(
            f"{progress}/batch_id={batch_id}"
        )

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Counts of every window so far, closed or still open: ``window_start, collection, token, cnt``."""
    return _summed(read_log(spark, counts, LOG_SCHEMA))


def read_emitted_windows(spark: SparkSession, emitted: str) -> DataFrame:
    """Windows emitted as final, each once: ``batch_id, window_start, collection, token, cnt``."""
    return read_log(spark, emitted, COUNT_SCHEMA)
