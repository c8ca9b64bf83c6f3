"""Source, batch log and query helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyset.operators.tokenize import SIDE, tokenize

LINE_SCHEMA = (
    "line_id BIGINT, collection STRING, file_path STRING, byte_offset BIGINT, value STRING, "
    "written_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ"
)


def line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of lines from Parquet files landing under ``path``, oldest file first."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_tokens(lines: DataFrame, collections=("A", "B"), keep=()) -> DataFrame:
    """Token occurrences of a line stream: ``*keep, side, token``."""
    rows = lines.where(F.col("collection").isin(list(collections)))
    return tokenize(rows, keep=[*keep, "collection"], byte_offset="byte_offset").withColumnRenamed("collection", SIDE)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Store one micro-batch's rows under ``batch_id=<n>``, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_log(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All stored batches of a log (``batch_id`` included); empty when nothing was stored yet."""
    try:
        return spark.read.parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], f"{schema}, batch_id INT")
        raise


def read_batch(spark: SparkSession, table: str, batch_id: int, schema: str) -> DataFrame:
    """The rows that one micro-batch stored; none for a batch before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/batch_id={batch_id}")


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The most recent stored row of each key (largest ``batch_id``)."""
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return best.select(*keys, "_r.*")


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
