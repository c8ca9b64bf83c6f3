"""Output layout: hash shards that each ascend in UTF-8 byte order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def sorted_shards(df: DataFrame, num_shards: int | None = None, keys: Sequence[str] = ("token",)) -> DataFrame:
    """Lay out ``df`` so each key is in one partition and each partition ascends by key.

    There is no global order: a range partitioning would need a sample of
    the keys and buys nothing the readers of the shards need.  String keys
    sort by UTF-8 bytes.  Without ``num_shards`` the partition count is
    left to the session (and to adaptive execution).
    """
    keys = list(keys)
    if num_shards is None:
        parted = df.repartition(*keys)
    else:
        if num_shards < 1:
            raise ValueError("num_shards must be at least 1")
        parted = df.repartition(num_shards, *keys)
    return parted.sortWithinPartitions(*keys)
