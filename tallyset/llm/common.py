"""What the corpus operators share: stored intermediates, batches cut by size, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyset.session import fresh_location

#: Characters of text that a Python task works on at a time.
CHUNK_CHARS = 2_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared job folder and read back: later steps survive lost executors."""
    location = fresh_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_CHARS) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of about ``size`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = total = 0
        for i, n in enumerate(lengths):
            if total and total + n > size:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += int(n)
        if start < batch.num_rows:
            yield batch.slice(start)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type; direction, repeats and
    self-links do not matter.  Returns ``node`` and ``component`` for every node with a link to
    another one, and no rows for an empty input.

    Alternates the large-star and small-star steps, which relink neighbours to the smallest one
    around them until only stars remain: O(log^2 n) passes, and no pass ever makes more links than
    it was given.  Every pass is a keyed minimum joined back on the key, written to the shared folder.
    """

    def relink(links: DataFrame) -> DataFrame:
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        return links.join(lowest, "a")

    def fingerprint(links: DataFrame):
        return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = fingerprint(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = relink(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        large = large.where("a <> b").distinct()
        small = relink(large)
        small = small.select("a", F.col("low").alias("b")).union(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = stored(small.where("a <> b").distinct(), "links")
        after = fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
