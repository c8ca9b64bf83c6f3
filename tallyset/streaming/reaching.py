"""Which tokens of an A line were written in B soon afterwards, followed over arriving lines.

Only lines that arrive within ``allowed`` of being written take part.  That sets a time before which nothing
can be written any more: the latest arrival minus ``allowed``.  A line of A is settled once everything in
its reach is older than that, and its tokens found in B are then emitted, once.  Lines that are not settled,
and lines of B that they or later ones can still find, are carried from one micro-batch to the next.
Arrival times are assumed to grow from one micro-batch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyset.functions.times import wall_clock
from tallyset.functions.tokens import line_text, token_array
from tallyset.operators.tokenize import SIDE
from tallyset.plans.inputs import TOKENS_SQL
from tallyset.streaming.common import read_batch, read_log, write_batch

WITHIN = "60 minutes"
ALLOWED = "2 hours"
FOUND_SCHEMA = "a_line_id BIGINT, token STRING, b_written_at TIMESTAMP_NTZ"
#: ``line_id`` is NULL for B, where only the time counts.
WAITING_SCHEMA = "side STRING, line_id BIGINT, token STRING, written_at TIMESTAMP_NTZ"
PROGRESS_SCHEMA = "reached TIMESTAMP_NTZ"

TOKENS_REACHING_B_SQL = TOKENS_SQL + """,
timely AS (SELECT DISTINCT collection, line_id, token, written_at FROM tokens WHERE ingested_at BETWEEN written_at AND written_at + INTERVAL 2 HOUR)
SELECT a.line_id AS a_line_id, a.token, min(b.written_at) AS b_written_at
FROM timely a JOIN timely b ON a.token = b.token AND b.written_at BETWEEN a.written_at AND a.written_at + INTERVAL 1 HOUR
WHERE a.collection = 'A' AND b.collection = 'B' GROUP BY a.line_id, a.token
"""


def line_vocabulary(lines: DataFrame) -> DataFrame:
    """The tokens of each A and B line, each once, as `WAITING_SCHEMA`; no rows are moved for it."""
    line_id = F.when(F.col("collection") == "A", F.col("line_id")).alias("line_id")
    tokens = F.explode(F.array_distinct(token_array(line_text("value", "byte_offset")))).alias("token")
    return lines.where("collection IN ('A', 'B')").select(F.col("collection").alias(SIDE), line_id, tokens, "written_at")


def first_after(waiting: DataFrame, within: str = WITHIN) -> DataFrame:
    """For each A row of ``waiting`` the earliest time at or after its own, up to ``within`` later, when B has the token.

    Rows meet in slots of the length ``within``, and there in the order of time, so no pairs are made and a
    frequent token is spread over as many groups as there are slots.
    """
    reach = F.expr(f"INTERVAL '{within}'")
    slotted = waiting.withColumn("slot", F.window("written_at", within)["start"])
    # A row of B is also in reach of the slot before.
    earlier = F.when(F.col(SIDE) == "B", F.array("slot", F.col("slot") - reach)).otherwise(F.array("slot"))
    slotted = slotted.withColumn("slot", F.explode(earlier))
    later = Window.partitionBy("token", "slot").orderBy(F.desc("written_at"), F.desc(SIDE)).rowsBetween(Window.unboundedPreceding, 0)
    nearest = F.last(F.when(F.col(SIDE) == "B", F.col("written_at")), ignorenulls=True).over(later)
    found = slotted.withColumn("b_written_at", nearest).where((F.col(SIDE) == "A") & (F.col("b_written_at") <= F.col("written_at") + reach))
    # A line that was delivered twice counts once; its rows are in one slot, so they are together already.
    return found.select("line_id", "token", "slot", "written_at", "b_written_at").distinct().select(F.col("line_id").alias("a_line_id"), "token", "b_written_at")


def start_tokens_reaching_b(
    lines: DataFrame, table: str, checkpoint: str, within: str = WITHIN, allowed: str = ALLOWED, available_now: bool = True
) -> StreamingQuery:
    """Emit settled rows at ``table``; a batch that runs again after a stop replaces what it left."""
    reach, late = F.expr(f"INTERVAL '{within}'"), F.expr(f"INTERVAL '{allowed}'")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = read_batch(spark, f"{table}/progress", batch_id - 1, PROGRESS_SCHEMA).first()
        reached = max((t for t in (start and start[0], batch.agg(F.max("ingested_at")).first()[0]) if t), default=None)
        timely = batch.where((F.col("ingested_at") >= F.col("written_at")) & (F.col("ingested_at") <= F.col("written_at") + late))
        tokens = line_vocabulary(timely)
        waiting = read_batch(spark, f"{table}/waiting", batch_id - 1, WAITING_SCHEMA).unionByName(tokens)
        # Nothing that is written before this can still arrive in time.
        edge = wall_clock(reached) - late if reached else F.lit(None).cast("timestamp_ntz")
        is_settled = F.coalesce(F.col("written_at") + reach < edge, F.lit(False))
        write_batch(first_after(waiting.where((F.col(SIDE) == "B") | is_settled), within), f"{table}/found", batch_id)
        # A row of B is out of reach at the same age as a row of A is settled.
        write_batch(waiting.where(~is_settled), f"{table}/waiting", batch_id)
        write_batch(spark.createDataFrame([(reached,)], PROGRESS_SCHEMA), f"{table}/progress", batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_settled_tokens(spark: SparkSession, table: str) -> DataFrame:
    """The rows emitted so far, which no later line changes: ``a_line_id, token, b_written_at, batch_id``."""
    return read_log(spark, f"{table}/found", FOUND_SCHEMA)


def read_tokens_reaching_b(spark: SparkSession, table: str, within: str = WITHIN) -> DataFrame:
    """Settled rows and those of lines that still wait, as if nothing more arrived: ``a_line_id, token, b_written_at``."""
    settled = read_settled_tokens(spark, table).drop("batch_id")
    last = read_log(spark, f"{table}/progress", PROGRESS_SCHEMA).agg(F.max("batch_id")).first()[0]
    waiting = read_batch(spark, f"{table}/waiting", -1 if last is None else last, WAITING_SCHEMA)
    return settled.unionByName(first_after(waiting, within))
