"""A minus B maintained over arriving lines, with additions and withdrawals.

A stateful aggregate keeps, per token, whether it was ever seen in A and
ever seen in B.  Each micro-batch publishes, for the tokens it touched,
whether they now belong to the result (``present``): a token enters when
first seen in A and leaves for good once seen in B, since "seen in B"
never becomes false again.  The table is the latest state of each token,
keeping those present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyset.operators.tokenize import SIDE
from tallyset.streaming.common import read_log, stream_tokens, write_batch
from tallyset.streaming.compaction import compact_log, folded_log

STATE_SCHEMA = "token STRING, present BOOLEAN"


def start_token_difference(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    seen = stream_tokens(lines).groupBy("token").agg(
        F.bool_or(F.col(SIDE) == "A").alias("in_a"), F.bool_or(F.col(SIDE) == "B").alias("in_b")
    )
    events = seen.select("token", (F.col("in_a") & ~F.col("in_b")).alias("present"))
    writer = (
        events.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, table, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_token_difference(spark: SparkSession, table: str) -> DataFrame:
    """Tokens currently in A minus B: ``token`` (from the latest compaction on, if any)."""
    return folded_log(spark, table, STATE_SCHEMA, ["token"]).where("present").select("token")


def compact_token_difference(spark: SparkSession, table: str) -> DataFrame:
    """Fold the membership log into a committed snapshot: ``token, present``."""
    return compact_log(spark, table, STATE_SCHEMA, ["token"])


def read_difference_events(spark: SparkSession, table: str) -> DataFrame:
    """Published changes in order: ``batch_id, token, present`` (true = added, false = withdrawn)."""
    return read_log(spark, table, STATE_SCHEMA).select("batch_id", "token", "present")
