"""Counted union of A and B kept current as lines arrive.

A stateful streaming aggregate counts each token; in update mode every
micro-batch yields the tokens whose count changed, with their new totals,
and these are stored as that batch's part of the counts log.  The
current table is the latest total of each token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyset.streaming.common import stream_tokens, write_batch
from tallyset.streaming.compaction import folded_counts


def start_union_counts(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    counts = stream_tokens(lines).groupBy("token").agg(F.count(F.lit(1)).alias("cnt"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, table, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_union_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts table as of the last completed batch: ``token, cnt``.

    The latest committed compaction of the log, if any, stands in for the
    batches it covers.
    """
    return folded_counts(spark, table).select("token", "cnt")
