"""A minus B over the last days, kept current over arriving lines.

A token is in the recent difference while it has arrived in A, and not in B, within the time ``recent``.  It
enters when it arrives in A or when its last arrival in B grows old, and leaves when it arrives in B or when
its last arrival in A grows old.

Each micro-batch publishes the changes between the latest arrival before it and its own latest arrival, also
of tokens that it does not hold.  All it needs from the past is when each token last arrived on each side,
and that only until it grows old.  Arrival times are assumed to grow from one micro-batch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyset.functions.times import wall_clock
from tallyset.operators.periods import one_sided_changes, periods_of
from tallyset.operators.tokenize import SIDE
from tallyset.plans.inputs import TOKENS_SQL
from tallyset.streaming.common import read_batch, read_log, stream_tokens, write_batch

RECENT = "7 days"
CHANGE_SCHEMA = "token STRING, at TIMESTAMP_NTZ, alone BOOLEAN"
ARRIVAL_SCHEMA = "token STRING, side STRING, at TIMESTAMP_NTZ"
PROGRESS_SCHEMA = "reached TIMESTAMP_NTZ"

RECENT_DIFFERENCE_SQL = TOKENS_SQL + """,
steps AS (
  SELECT token, ingested_at AS moment, collection, 1 AS step FROM tokens WHERE collection IN ('A', 'B')
  UNION ALL SELECT token, ingested_at + INTERVAL 7 DAY, collection, -1 FROM tokens WHERE collection IN ('A', 'B')),
times AS (
  SELECT token, moment, sum(CASE collection WHEN 'A' THEN step ELSE 0 END) AS a, sum(CASE collection WHEN 'B' THEN step ELSE 0 END) AS b
  FROM steps GROUP BY token, moment),
states AS (
  SELECT token, moment, sum(a) OVER w > 0 AND sum(b) OVER w = 0 AS alone FROM times WINDOW w AS (PARTITION BY token ORDER BY moment)),
changes AS (
  SELECT * FROM states WHERE moment <= (SELECT max(ingested_at) FROM text_lines)
  QUALIFY alone <> coalesce(lag(alone) OVER (PARTITION BY token ORDER BY moment), false))
SELECT token, moment AS entered_at, lead(moment) OVER (PARTITION BY token ORDER BY moment) AS left_at FROM changes QUALIFY alone
"""


def start_recent_difference(lines: DataFrame, table: str, checkpoint: str, recent: str = RECENT, available_now: bool = True) -> StreamingQuery:
    """Publish entries and withdrawals at ``table``; a batch that runs again after a stop replaces what it left."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = read_batch(spark, f"{table}/progress", batch_id - 1, PROGRESS_SCHEMA).first()
        reached = max((t for t in (start and start[0], batch.agg(F.max("ingested_at")).first()[0]) if t), default=None)
        known = read_batch(spark, f"{table}/arrivals", batch_id - 1, ARRIVAL_SCHEMA)
        arrivals = known.unionByName(stream_tokens(batch, keep=["ingested_at"]).withColumnRenamed("ingested_at", "at"))
        changes = one_sided_changes(arrivals, recent, ["token"])
        if start and start[0]:
            changes = changes.where(F.col("at") > wall_clock(start[0]))
        last = arrivals.groupBy("token", SIDE).agg(F.max("at").alias("at"))
        if reached:
            changes = changes.where(F.col("at") <= wall_clock(reached))
            last = last.where(F.col("at") + F.expr(f"INTERVAL '{recent}'") > wall_clock(reached))
        write_batch(changes, f"{table}/changes", batch_id)
        write_batch(last, f"{table}/arrivals", batch_id)
        write_batch(spark.createDataFrame([(reached,)], PROGRESS_SCHEMA), f"{table}/progress", batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_recent_changes(spark: SparkSession, table: str) -> DataFrame:
    """Entries (``alone``) and withdrawals as they were published: ``token, at, alone, batch_id``."""
    return read_log(spark, f"{table}/changes", CHANGE_SCHEMA)


def read_recent_difference(spark: SparkSession, table: str) -> DataFrame:
    """The periods of each token in the recent difference: ``token, entered_at, left_at`` (NULL while it is in)."""
    periods = periods_of(read_recent_changes(spark, table), ["token"])
    return periods.withColumnsRenamed({"from_time": "entered_at", "to_time": "left_at"})
