"""The set programs: counted union, intersection, difference, staged difference.

Each program reads the lines of two collections, runs one keyed
aggregate, and writes its result as tab-separated text that replaces the
output location, in shards that each ascend in UTF-8 byte order with no
key in two shards.  The returned DataFrame reads the written files back.

`run_union`, `run_intersection`, `run_difference` and
`run_staged_difference` do the same for plain text files (a path, or a
directory of them, per side).
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.operators.aggregates import exclusion_marker
from tallyset.operators.expressions import Expression, evaluate, labels_in
from tallyset.operators.setops import counts_tagged, difference_tagged, intersection_tagged, union_counts_tagged
from tallyset.operators.tokenize import SIDE, tag_sources, tokenize
from tallyset.plans.inputs import TOKENS_SQL, line_input_locations, side_tokens
from tallyset.session import fresh_location
from tallyset.sources.text_files import (
    check_output_location,
    input_locations,
    keys_where_value,
    read_key_values,
    read_lines,
    write_key_values,
    write_keys,
)

UNION_COUNTS_SQL = TOKENS_SQL + "SELECT token, count(*) AS cnt FROM ab GROUP BY token"
INTERSECTION_SQL = TOKENS_SQL + (
    "SELECT token FROM ab WHERE side = 'A' INTERSECT SELECT token FROM ab WHERE side = 'B'"
)
DIFFERENCE_SQL = TOKENS_SQL + "SELECT token FROM ab WHERE side = 'A' EXCEPT SELECT token FROM ab WHERE side = 'B'"


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``token<TAB>count`` lines back as ``token STRING, cnt BIGINT``."""
    return read_key_values(spark, path).select("token", F.col("val").cast("bigint").alias("cnt"))


def read_keys(spark: SparkSession, path: str) -> DataFrame:
    """Read ``token<TAB>`` lines back as ``token STRING``."""
    return read_key_values(spark, path).select("token")


# --- programs over tagged token relations -----------------------------------------


def write_union(tagged: DataFrame, output: str, num_shards: int | None = None, inputs=()) -> None:
    write_key_values(union_counts_tagged(tagged), output, "cnt", num_shards, inputs=inputs)


def write_intersection(tagged: DataFrame, output: str, num_shards: int | None = None, inputs=()) -> None:
    write_keys(intersection_tagged(tagged), output, num_shards, inputs=inputs)


def write_difference(tagged: DataFrame, output: str, num_shards: int | None = None, inputs=()) -> None:
    write_keys(difference_tagged(tagged), output, num_shards, inputs=inputs)


def staged_difference(
    tagged: DataFrame,
    stage_path: str,
    output: str,
    num_shards: int | None = None,
    inputs=(),
) -> DataFrame:
    """A minus B in two stages, keeping the stage.

    Stage one writes the marker table (``token<TAB>0`` or ``token<TAB>-1``)
    to ``stage_path``; the write is an action, so stage two starts only
    after it committed.  Stage two reads the stored stage, not the inputs,
    keeps keys whose marker is the string ``0`` and writes them to
    ``output``.  Returns the result, read back.
    """
    spark = tagged.sparkSession
    ins = list(inputs)
    check_output_location(stage_path, ins + input_locations(tagged))
    check_output_location(output, ins + input_locations(tagged) + [stage_path])
    write_key_values(exclusion_marker(tagged, ["token"]), stage_path, "marker", num_shards, inputs=ins)
    keep = keys_where_value(read_key_values(spark, stage_path), "val", "0")
    write_keys(keep, output, num_shards, inputs=ins)
    return read_keys(spark, output)


# --- the same programs over text files ---------------------------------------------


def _file_tokens(spark: SparkSession, left: str, right: str) -> DataFrame:
    return tag_sources(tokenize(read_lines(spark, left)), tokenize(read_lines(spark, right)))


def run_union(spark: SparkSession, left: str, right: str, output: str, num_shards: int | None = None) -> None:
    """Counted union of the tokens of two text inputs, written as ``token<TAB>count``."""
    check_output_location(output, [left, right])
    write_union(_file_tokens(spark, left, right), output, num_shards, inputs=[left, right])


def run_intersection(spark: SparkSession, left: str, right: str, output: str, num_shards: int | None = None) -> None:
    """Distinct tokens of both text inputs, written as ``token<TAB>``."""
    check_output_location(output, [left, right])
    write_intersection(_file_tokens(spark, left, right), output, num_shards, inputs=[left, right])


def run_difference(spark: SparkSession, left: str, right: str, output: str, num_shards: int | None = None) -> None:
    """Distinct tokens of ``left`` absent from ``right``, written as ``token<TAB>``."""
    check_output_location(output, [left, right])
    write_difference(_file_tokens(spark, left, right), output, num_shards, inputs=[left, right])


def run_staged_difference(
    spark: SparkSession, left: str, right: str, stage_path: str, output: str, num_shards: int | None = None
) -> DataFrame:
    """Two-stage difference of two text inputs; the marker stage stays at ``stage_path``."""
    check_output_location(stage_path, [left, right])
    check_output_location(output, [left, right, stage_path])
    return staged_difference(_file_tokens(spark, left, right), stage_path, output, num_shards, inputs=[left, right])


# --- jobs over the text_lines table -------------------------------------------------


def token_union_counts(
    spark: SparkSession, folder: str, num_shards: int | None = None, output: str | None = None
) -> DataFrame:
    """Union program over collections A and B of ``text_lines``: ``token, cnt``.

    Replaces what is at ``output``; without one the result gets a new location.
    """
    out = output or fresh_location(spark, "union")
    write_union(side_tokens(spark, folder), out, num_shards, inputs=line_input_locations(spark, folder))
    return read_counts(spark, out)


def token_intersection(
    spark: SparkSession, folder: str, num_shards: int | None = None, output: str | None = None
) -> DataFrame:
    """Intersection program over collections A and B: ``token``, replacing what is at ``output``."""
    out = output or fresh_location(spark, "intersection")
    write_intersection(side_tokens(spark, folder), out, num_shards, inputs=line_input_locations(spark, folder))
    return read_keys(spark, out)


def token_difference(
    spark: SparkSession, folder: str, left: str = "A", right: str = "B", num_shards: int | None = None, output: str | None = None
) -> DataFrame:
    """Difference program: distinct tokens of ``left`` never found in ``right``, replacing what is at ``output``."""
    out = output or fresh_location(spark, "difference")
    tagged = side_tokens(spark, folder, (left, right))
    write_keys(
        difference_tagged(tagged, SIDE, (left, right)), out, num_shards, inputs=line_input_locations(spark, folder)
    )
    return read_keys(spark, out)


def staged_token_difference(
    spark: SparkSession, folder: str, num_shards: int | None = None, stage_path: str | None = None, output: str | None = None
) -> DataFrame:
    """Chained difference program over A and B; the marker table stays at ``stage_path``."""
    stage = stage_path or fresh_location(spark, "marker-stage")
    out = output or fresh_location(spark, "staged-difference")
    return staged_difference(side_tokens(spark, folder), stage, out, num_shards, line_input_locations(spark, folder))


# --- sinks as lines -----------------------------------------------------------------

WRITE_UNION_LINES_SQL = TOKENS_SQL + "SELECT concat(token, chr(9), count(*)) AS line FROM ab GROUP BY token"
WRITE_INTERSECTION_LINES_SQL = TOKENS_SQL + (
    "SELECT concat(token, chr(9)) AS line FROM "
    "(SELECT token FROM ab WHERE side = 'A' INTERSECT SELECT token FROM ab WHERE side = 'B')"
)


def _raw_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_lines(spark, path).select(F.col("value").alias("line"))


def write_union_lines(spark: SparkSession, folder: str, num_shards: int | None = None) -> DataFrame:
    """The exact text lines the union sink writes (``token<TAB>count``), read back as ``line``."""
    out = fresh_location(spark, "union-lines")
    write_union(side_tokens(spark, folder), out, num_shards, inputs=line_input_locations(spark, folder))
    return _raw_lines(spark, out)


def write_intersection_lines(spark: SparkSession, folder: str, num_shards: int | None = None) -> DataFrame:
    """The exact text lines the intersection sink writes (``token<TAB>``), read back as ``line``."""
    out = fresh_location(spark, "intersection-lines")
    tagged = side_tokens(spark, folder)
    inputs = line_input_locations(spark, folder)
    write_intersection(tagged, out, num_shards, inputs=inputs)
    return _raw_lines(spark, out)


SORTED_UNION_SHARDS_SQL = UNION_COUNTS_SQL


def sorted_union_shards(spark: SparkSession, folder: str, num_shards: int = 6) -> DataFrame:
    """The union result written in ``num_shards`` sorted shards: ``shard, token, cnt``.

    The shard of each row is the part file it was read back from, so the
    result shows the layout that was written.
    """
    out = fresh_location(spark, "union-shards")
    write_union(side_tokens(spark, folder), out, num_shards, inputs=line_input_locations(spark, folder))
    back = read_key_values(spark, out).withColumn("_file", F.input_file_name())
    shard = F.regexp_extract(F.col("_file"), r"part-(\d+)", 1).cast("int")
    return back.select(shard.alias("shard"), "token", F.col("val").cast("bigint").alias("cnt"))


# --- chained difference with resumable steps ---------------------------------------------

CHAINED_DIFFERENCE_SQL = TOKENS_SQL + (
    "SELECT token FROM tokens WHERE collection = 'A' "
    "EXCEPT SELECT token FROM tokens WHERE collection IN ('B', 'C')"
)


def _committed_steps(spark: SparkSession, chain: str, collections: tuple[str, ...]) -> dict[int, str]:
    """Paths of the steps that a chain has stored; they must have begun with the same collections."""
    try:
        log = spark.read.parquet(f"{chain}/_steps").collect()
    except AnalysisException as err:  # no step has committed yet
        if err.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    for row in log:
        if row.collections != list(collections[: row.step + 2]):
            raise ValueError(f"the chain at {chain!r} holds steps of other collections: {row.collections}")
    return {row.step: row.path for row in log}


def chained_difference(
    spark: SparkSession,
    folder: str,
    collections: tuple[str, ...] = ("A", "B", "C"),
    chain: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """First collection minus each later one, one stored step per subtraction.

    Step ``i`` reads the surviving tokens of step ``i - 1`` (or the first
    collection), removes every token of collection ``i + 1`` and stores
    what survives as ``token<TAB>`` lines.  A step counts as done only once
    its entry in the chain's step log is written, after its files
    committed; a rerun with the same ``chain`` skips done steps and never
    reads the files of a step that stopped.  A finished chain can be taken
    further with more collections, but not reused for different ones.
    """
    if len(collections) < 2:
        raise ValueError("a chained difference needs at least two collections")
    chain = chain or fresh_location(spark, "chain")
    inputs = line_input_locations(spark, folder)
    done = _committed_steps(spark, chain, tuple(collections))
    steps = len(collections) - 1
    for i in range(steps):
        if i in done:
            continue
        if i == 0:
            left = side_tokens(spark, folder, collections[:1]).select("token")
        else:
            left = read_keys(spark, done[i - 1])
        right = side_tokens(spark, folder, collections[i + 1 : i + 2]).select("token")
        survivors = difference_tagged(tag_sources(left, right))
        path = f"{chain}/step-{i}-{fresh_location(spark, 's').rsplit('-', 1)[-1]}"
        write_keys(survivors, path, inputs=inputs)
        record = spark.createDataFrame([(i, path, list(collections[: i + 2]))], "step INT, path STRING, collections ARRAY<STRING>")
        record.write.mode("append").parquet(f"{chain}/_steps")
        done[i] = path
    final = read_keys(spark, done[steps - 1])
    out = output or fresh_location(spark, "chained-difference")
    write_keys(final, out, inputs=inputs + [chain])
    return read_keys(spark, out)


# --- several operations in one job ---------------------------------------------------------

SET_EXPRESSION_TOKENS_SQL = TOKENS_SQL + """
SELECT token FROM tokens WHERE collection IN ('A', 'B')
EXCEPT (SELECT token FROM tokens WHERE collection = 'B' INTERSECT SELECT token FROM tokens WHERE collection = 'C')
"""


def set_expression_tokens(
    spark: SparkSession,
    folder: str,
    expression: Expression = ("difference", ("union", "A", "B"), ("intersection", "B", "C")),
) -> DataFrame:
    """Distinct tokens in the value of a nested set expression over collections (see `tallyset.operators.expressions`)."""
    return evaluate(side_tokens(spark, folder, labels_in(expression)), expression)


PUBLISH_SET_RESULTS_SQL = TOKENS_SQL + """,
c AS (SELECT token, count(*) AS n, bool_or(side = 'A') AS a, bool_or(side = 'B') AS b FROM ab GROUP BY token)
SELECT 'union' AS result, concat(token, chr(9), n) AS line FROM c
UNION ALL SELECT 'intersection', concat(token, chr(9)) FROM c WHERE a AND b
UNION ALL SELECT 'difference', concat(token, chr(9)) FROM c WHERE NOT b
UNION ALL SELECT 'markers', concat(token, chr(9), CASE WHEN b THEN '-1' ELSE '0' END) FROM c
"""
PUBLISHED = ("union", "intersection", "difference", "markers")


def write_results(counts: DataFrame, outputs: dict[str, str], num_shards: int | None = None) -> None:
    """Write the results named in ``outputs`` (some of `PUBLISHED`) from the counts of each token in A and B.

    ``counts`` (``token, a_cnt, b_cnt``) is read once per result, so it should be stored.
    """
    marker = F.when(F.col("b_cnt") > 0, "-1").otherwise("0")
    for name, location in outputs.items():
        match name:
            case "union":
                write_key_values(counts.withColumn("cnt", F.col("a_cnt") + F.col("b_cnt")), location, "cnt", num_shards)
            case "intersection":
                write_keys(counts.where("a_cnt > 0 AND b_cnt > 0"), location, num_shards)
            case "difference":
                write_keys(counts.where("b_cnt = 0"), location, num_shards)
            case "markers":
                write_key_values(counts.withColumn("marker", marker), location, "marker", num_shards)
            case _:
                raise ValueError(f"no result is called {name!r}")


def publish_set_results(
    spark: SparkSession, folder: str, outputs: dict[str, str] | None = None, num_shards: int | None = None
) -> DataFrame:
    """Run all set programs over A and B and write each result to the location given for it in ``outputs``.

    ``outputs`` has a location for each of `PUBLISHED`; without it they get new ones.  Locations that
    overlap the input or each other are refused before anything is replaced.  The text is split and
    counted once; the four results come from the stored counts.  Returns the written lines: ``result, line``.
    """
    outputs = outputs or {name: fresh_location(spark, f"published-{name}") for name in PUBLISHED}
    if set(outputs) != set(PUBLISHED):
        raise ValueError(f"outputs must name exactly {', '.join(PUBLISHED)}")
    taken = line_input_locations(spark, folder)
    for location in outputs.values():
        check_output_location(location, taken)
        taken.append(location)
    stored = fresh_location(spark, "side-counts")
    for location in outputs.values():
        check_output_location(location, [stored])
    counts_tagged(side_tokens(spark, folder)).write.parquet(stored)
    counts = spark.read.parquet(stored)
    write_results(counts, outputs, num_shards)
    lines = [_raw_lines(spark, outputs[name]).select(F.lit(name).alias("result"), "line") for name in PUBLISHED]
    return reduce(DataFrame.unionAll, lines)
