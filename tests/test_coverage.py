"""Phrases, covering groups and relational division on made-up rows, against plain Python."""

import random

from pyspark.sql import functions as F

from tallyset.operators.covering import covering_groups
from tallyset.operators.phrases import phrase_hits
from tallyset.plans.coverage_jobs import holders_of_all, word_list_covering_files
from tallyset.plans.inputs import tagged_tokens
from tallyset.plans.quality_jobs import clean_lists
from tallyset.sources.tables import token_lists


def _check_picks(picks, held, share=0.9):
    """Each pick adds nearly the most, and nothing is left uncovered."""
    covered = set()
    for number, (pick, group, new) in enumerate(sorted(picks), 1):
        most = max(len(items - covered) for items in held.values())
        assert pick == number and new == len(held[group] - covered) >= share * most > 0
        covered |= held[group]
    assert covered == set().union(*held.values())


def test_covering_groups_pick_nearly_the_best(spark):
    pick = random.Random(1)
    held = {g: {pick.randint(0, 300) for _ in range(pick.choice([1, 5, 40, 41, 42]))} for g in range(80)}
    held |= {g: held[g - 80] for g in range(80, 100)}
    rows = [(g, i) for g, items in held.items() for i in items for _ in range(2)] + [(None, 5), (7, None)]
    picks = covering_groups(spark.createDataFrame(rows, "group long, item long")).collect()
    _check_picks([tuple(r) for r in picks], held)
    assert covering_groups(spark.createDataFrame([], "group long, item long")).count() == 0


def test_files_that_show_all_listed_words(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    words = {r.token for r in clean_lists(token_lists(spark, folder)).collect()}
    held = {}
    for r in tagged_tokens(spark, folder, None, keep=["file_path"]).where(F.col("token").isin(list(words))).distinct().collect():
        held.setdefault((r.side, r.file_path), set()).add(r.token)
    picks = [(r.pick, (r.collection, r.file_path), r.new_words) for r in word_list_covering_files(spark, folder).collect()]
    _check_picks(picks, held)


def test_phrases_are_found_wherever_their_words_follow_each_other(spark):
    lines = [(1, "A", "a b  a\tb a b"), (2, "A", "x a a a a"), (3, "B", None), (4, "B", ""), (5, "B", "a"), (6, "B", "b\na b c"), (7, "B", "ab a-b")]
    phrases = [("one", "a b"), ("one", " a\tb"), ("one", "a a a"), ("two", "a b"), ("two", "a b c"), ("two", ""), ("two", None), ("two", "b c d"), ("two", "c")]
    found = phrase_hits(spark.createDataFrame(lines, "line_id long, collection string, text string"), spark.createDataFrame(phrases, "list_name string, phrase string"))
    assert sorted(map(tuple, found.collect())) == [
        ("one", "A", "a a a", 2, 1), ("one", "A", "a b", 3, 1), ("one", "B", "a b", 1, 1),
        ("two", "A", "a b", 3, 1), ("two", "B", "a b", 1, 1), ("two", "B", "a b c", 1, 1), ("two", "B", "c", 1, 1),
    ]
    none = spark.createDataFrame([], "list_name string, phrase string")
    assert phrase_hits(spark.createDataFrame(lines, "line_id long, collection string, text string"), none).count() == 0


def test_holders_of_all_items(spark):
    needed = spark.createDataFrame([("g", 1), ("g", 2), ("g", 2), ("h", 3), ("h", None), (None, 4)], "area string, item int")
    held = spark.createDataFrame([("p", 1), ("p", 2), ("p", 2), ("q", 1), ("q", 1), ("q", 3), (None, 3), ("r", None), ("p", 4)], "who string, item int")
    assert sorted(map(tuple, holders_of_all(held, needed, "area", "item", "who").collect())) == [("g", "p", 2), ("h", "q", 1)]


def test_a_pass_does_not_shuffle_what_is_left(spark):
    from tallyset.operators.covering import _without

    held = spark.range(100).selectExpr("id % 7 AS `group`", "CAST(id AS STRING) AS item")
    left = _without(held, {str(i) for i in range(90)})
    assert sorted(r.item for r in left.collect()) == [str(i) for i in range(90, 100)]
    assert "hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
