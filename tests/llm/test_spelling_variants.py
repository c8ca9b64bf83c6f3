"""Spelling variants against a comparison of all words with each other."""

import random

import pytest

from tallyset.llm.spelling_variants import last_forms, spelling_forms, words_of


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts, least_letters, least_count, times):
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = {w: sorted((v for v in words if _near(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: near[w][0] for w in words if near[w] and words[near[w][0]] >= times * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def _frame(spark, counts):
    return spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")


@pytest.mark.parametrize("letters", ["ab", "abcé𝒳"])
def test_equals_comparison_of_all_words(spark, letters):
    # Made-up words of few letters: many neighbours, letters in a row, ties in frequency.
    pick = random.Random(len(letters))
    counts = {"".join(pick.choice(letters) for _ in range(pick.randint(1, 7))): pick.choice([1, 2, 2, 5, 11, 60]) for _ in range(250)}
    found = spelling_forms(_frame(spark, counts), least_letters=3, least_count=2, times=5)
    assert {tuple(r) for r in found.collect()} == _expected(counts, 3, 2, 5)


def test_chain_leads_to_the_last_form(spark):
    counts = {"kitten": 2, "mitten": 12, "mittens": 70, "smittens": 400}
    roots = {r.word: r.root for r in spelling_forms(_frame(spark, counts), least_count=2).collect()}
    assert set(roots.values()) == {"smittens"}
    steps = spark.createDataFrame([(str(i), str(i + 1)) for i in range(20)], "word string, form string")
    assert {r.root for r in last_forms(steps).collect()} == {"20"}


def test_words_of_odd_texts(spark):
    long = "x" * 100_000
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (3, "Élan ÉTÉS isn't STRASSE naïve_words"), (None, long)], "doc_id long, text string"
    )
    found = [(r.doc_id, r.word) for r in words_of(docs.withColumn("word", docs.text), least=4).collect()]
    assert found == [(3, "Élan"), (3, "ÉtÉs"), (3, "strasse"), (3, "naïve"), (3, "words"), (None, long)]


def test_no_words_and_one_long_word(spark):
    none = spark.createDataFrame([(None,)], "word string")
    assert spelling_forms(none).count() == 0
    rows = _frame(spark, {"y" * 3000: 5, "y" * 2999: 30}).unionAll(none)
    assert {(r.n, r.n_near, r.form_n) for r in spelling_forms(rows).collect()} == {(5, 1, 30), (30, 1, None)}
