"""When each token was first seen in A and in B, with new-in-B alerts.

A stateful aggregate keeps the earliest arrival of each token on each
side.  Each micro-batch stores the changed tokens' state, and raises an
alert for a token whose earliest B arrival precedes its earliest A
arrival (or which has no A arrival), unless an earlier batch already
alerted on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyset.operators.tokenize import SIDE
from tallyset.plans.inputs import TOKENS_SQL
from tallyset.streaming.common import read_log, stream_tokens, write_batch
from tallyset.streaming.compaction import compact_log, folded_log

STATE_SCHEMA = "token STRING, first_a TIMESTAMP_NTZ, first_b TIMESTAMP_NTZ, new_in_b BOOLEAN"

TOKEN_FIRST_SEEN_SQL = TOKENS_SQL + """,
f AS (SELECT token, min(ingested_at) FILTER (WHERE collection = 'A') AS first_a,
             min(ingested_at) FILTER (WHERE collection = 'B') AS first_b
      FROM tokens WHERE collection IN ('A', 'B') GROUP BY token)
SELECT token, first_a, first_b, first_b IS NOT NULL AND (first_a IS NULL OR first_b < first_a) AS new_in_b FROM f
"""


def first_seen(tokens: DataFrame) -> DataFrame:
    """``token, first_a, first_b, new_in_b`` from tokens carrying ``ingested_at`` and ``side``."""
    f = tokens.groupBy("token").agg(
        F.min(F.when(F.col(SIDE) == "A", F.col("ingested_at"))).alias("first_a"),
        F.min(F.when(F.col(SIDE) == "B", F.col("ingested_at"))).alias("first_b"),
    )
    new_in_b = F.col("first_b").isNotNull() & (F.col("first_a").isNull() | (F.col("first_b") < F.col("first_a")))
    return f.withColumn("new_in_b", new_in_b)


def start_first_seen(lines: DataFrame, table: str, alerts: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    state = first_seen(stream_tokens(lines, keep=["ingested_at"]))

    def store(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        write_batch(df, table, batch_id)
        earlier = read_log(spark, alerts, "token STRING, first_b TIMESTAMP_NTZ").where(F.col("batch_id") < batch_id)
        fresh = df.where("new_in_b").select("token", "first_b").join(earlier.select("token"), "token", "left_anti")
        write_batch(fresh, alerts, batch_id)

    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_first_seen(spark: SparkSession, table: str) -> DataFrame:
    """The first-seen table: ``token, first_a, first_b, new_in_b`` (from the latest compaction on, if any)."""
    return folded_log(spark, table, STATE_SCHEMA, ["token"])


def compact_first_seen(spark: SparkSession, table: str) -> DataFrame:
    """Fold the first-seen log into a committed snapshot: ``token, first_a, first_b, new_in_b``."""
    return compact_log(spark, table, STATE_SCHEMA, ["token"])


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Alerts raised so far, one per token: ``batch_id, token, first_b``."""
    return read_log(spark, alerts, "token STRING, first_b TIMESTAMP_NTZ").select("batch_id", "token", "first_b")
