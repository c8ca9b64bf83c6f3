"""Line-oriented text files: the input and output format of the set jobs.

Inputs are read one row per line.  Results are written as unquoted,
header-less ``key<TAB>value`` lines (``key<TAB>`` for plain sets), in a
layout where each key is in exactly one part file and every part file
ascends in UTF-8 byte order (see `tallyset.operators.layout`).  Writing
replaces whatever is at the target, after checking that the target does
not overlap any input, because Spark would otherwise delete the input
before reading it.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.functions.stage_fields import stage_key, stage_value
from tallyset.functions.tokens import BYTE_ORDER_MARK
from tallyset.operators.layout import sorted_shards

TAB = "\t"


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan a text file or directory, one row per line: ``value STRING``.

    Malformed UTF-8 becomes U+FFFD and a byte-order mark at the start of a
    file is dropped by the reader.
    """
    return spark.read.text(path)


def read_key_values(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan an earlier result and split each line at tabs: ``token, val``.

    ``val`` is the second field as text, empty after a trailing tab and
    NULL when the line has no tab; further fields are ignored.  Only a line
    feed ends a line, so keys and values may hold a carriage return.
    """
    return key_values(spark.read.text(path, lineSep="\n"))


def key_values(lines: DataFrame, column: str = "value") -> DataFrame:
    """Split a column of stage lines into ``token`` and ``val``, keeping other columns."""
    others = [c for c in lines.columns if c != column]
    return lines.select(
        *others,
        stage_key(column).alias("token"),
        stage_value(column).alias("val"),
    )


def keys_where_value(df: DataFrame, column: str = "val", equals: str = "0", keys: Iterable[str] = ("token",)) -> DataFrame:
    """Distinct keys having a row whose ``column``, as a string, equals ``equals``.

    The comparison is on text, so ``00``, `` 0`` or ``0<CR>`` do not match ``0``.
    """
    keys = list(keys)
    return df.where(F.col(column).cast("string") == F.lit(equals)).select(*keys).distinct()


def _location(path: str) -> tuple[str, str, str]:
    """Scheme, authority and absolute path as the path's own file system sees them."""
    spark = SparkSession.getActiveSession()
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toUri()
    return uri.getScheme() or "", uri.getAuthority() or "", posixpath.normpath(uri.getPath() or "/")


def _at_or_under(inner: tuple[str, str, str], outer: tuple[str, str, str]) -> bool:
    if inner[:2] != outer[:2]:
        return False
    return inner[2] == outer[2] or inner[2].startswith(outer[2].rstrip("/") + "/")


def check_output_location(output: str, inputs: Iterable[str]) -> None:
    """Raise if ``output`` is an input location, lies under one, or holds one.

    Call it before anything is deleted: an overwrite of such a location
    would destroy the data the job is about to read.
    """
    out = _location(output)
    for src in inputs:
        loc = _location(src)
        if _at_or_under(out, loc) or _at_or_under(loc, out):
            raise ValueError(f"output location {output!r} overlaps input location {src!r}")


def input_locations(*frames: DataFrame) -> list[str]:
    """The files and folders that the DataFrames were told to read, not every file in them."""
    found: list[str] = []
    for df in frames:
        leaves = df._jdf.queryExecution().analyzed().collectLeaves()
        for k in range(leaves.size()):
            leaf = leaves.apply(k)
            if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
                roots = leaf.relation().location().rootPaths()
                found.extend(roots.apply(i).toString() for i in range(roots.size()))
    return found


def _text_key(col: str) -> F.Column:
    c = F.col(col)
    bad = c.isNull() | c.contains(TAB) | c.contains("\n")
    return F.when(bad, F.raise_error(F.lit(f"key column {col} holds NULL, tab or line feed; write it as Parquet"))).otherwise(c)


def _write_lines(laid: DataFrame, line: F.Column, path: str) -> None:
    """Write one text file per partition of ``laid``, replacing ``path``.

    Readers drop a U+FEFF that opens a file.  If a file's first key starts with one, the file gets another
    in front of it, so that the key comes back whole.
    """
    is_first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    marked = laid.select(line.alias("value"), is_first.alias("is_first"))
    opened = F.when(F.col("is_first") & F.col("value").startswith(BYTE_ORDER_MARK), F.concat(F.lit(BYTE_ORDER_MARK), "value"))
    marked.select(F.coalesce(opened, "value").alias("value")).write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)


def write_key_values(
    df: DataFrame,
    path: str,
    value: str,
    num_shards: int | None = None,
    key: str = "token",
    inputs: Iterable[str] = (),
) -> None:
    """Write ``key<TAB>value`` lines in sorted shards, replacing ``path``."""
    check_output_location(path, list(inputs) + input_locations(df))
    laid = sorted_shards(df.select(key, value), num_shards, keys=(key,))
    _write_lines(laid, F.concat(_text_key(key), F.lit(TAB), F.col(value).cast("string")), path)


def write_keys(
    df: DataFrame,
    path: str,
    num_shards: int | None = None,
    key: str = "token",
    inputs: Iterable[str] = (),
) -> None:
    """Write a set as ``key<TAB>`` lines (trailing tab kept) in sorted shards, replacing ``path``."""
    check_output_location(path, list(inputs) + input_locations(df))
    laid = sorted_shards(df.select(key), num_shards, keys=(key,))
    _write_lines(laid, F.concat(_text_key(key), F.lit(TAB)), path)
