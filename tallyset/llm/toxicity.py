"""Severity of toxic text by ordinal regression.

A cumulative-link model has one weight per term and one threshold per severity grade: the log odds that
a text is worse than grade k are ``score - threshold[k]``, with the same score for every k.  The terms
are all words, and beginnings of words, that a few labelled rows hold and that are more frequent in toxic ones:
a beginning stands for all forms of a word, also those that no labelled row has.  A text's features are the
counts of its terms.  The ridge penalty weighs them: the less a word's frequencies differ, the more a weight costs.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from array import array
from collections import Counter
from collections.abc import Callable, Container, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.llm.common import stored
from tallyset.sources.tables import read_table

#: Labelled rows that the model is fitted on at most, up to half of them toxic; they are picked by a hash of their id.
FIT_ROWS = 20_000
#: Labelled rows that hold a term at least.
TERM_ROWS = 2
#: Likelihood-ratio statistic from which a word counts towards severity; about one in 10^7 words gets there by chance.
TIED = 28.0
#: Different such words from which a text labelled toxic counts as severe.
SEVERE_TERMS = 3
#: Share of the probability that must lie above grade 0 to reject a text.
REJECT = 0.5
#: Letters of the beginning of a word.
BEGINNING = 4
#: Words that a task remembers, and counts at a time.
REMEMBERED = 100_000
WORD = re.compile(r"[^\W_]+")


def words_of(text: str) -> Iterator[str]:
    """The words one by one: a very long text has more of them than a task should hold."""
    return map(re.Match.group, WORD.finditer(text.lower()))


def terms_of(text: str) -> Iterator[str]:
    """Each word, and the beginning of each longer one with a ``*``."""
    for word in words_of(text):
        yield word
        if len(word) > BEGINNING:
            yield word[:BEGINNING] + "*"


class TermCounter:
    """Counts the ``terms`` in texts; remembers which ones the latest words stand for."""

    def __init__(self, terms: Container[str]):
        self.known = functools.lru_cache(maxsize=REMEMBERED)(lambda word: tuple(t for t in terms_of(word) if t in terms))

    def __call__(self, text: str) -> Counter:
        words, counts = words_of(text), Counter()
        # A very long text is counted in parts.
        while part := Counter(itertools.islice(words, REMEMBERED)):
            for word, n in part.items():
                for term in self.known(word):
                    counts[term] += n
        return counts


@dataclass(frozen=True)
class OrdinalModel:
    """``weights`` by term, and ascending ``thresholds``: one fewer than there are grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def above(self, texts: Iterable[str]) -> Iterator[list[float]]:
        """The probability that each text is worse than grade 0, 1, ..."""
        count = TermCounter(self.weights)
        for text in texts:
            score = sum(self.weights[term] * math.log1p(n) for term, n in sorted(count(text).items()))
            yield [float(1 / (1 + np.exp(t - score))) for t in self.thresholds]


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Without the linear algebra library, whose threads wait for each other on a busy machine."""
    return float((a * b).sum())


def minimum(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, steps: int = 500, memory: int = 10) -> np.ndarray:
    """Where ``loss`` (value and slope) is least, by steps that learn its curvature from the latest slopes."""
    at, (now, slope) = start, loss(start)
    # Each move with the change of the slope along it, and their product.
    moves: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(steps):
        way, shares = -slope, []
        for move, bend, product in reversed(moves):
            shares.append(_dot(move, way) / product)
            way = way - shares[-1] * bend
        way = way * (moves[-1][2] / _dot(moves[-1][1], moves[-1][1]) if moves else 1 / max(np.abs(slope).sum(), 1e-12))
        for (move, bend, product), share in zip(moves, reversed(shares), strict=True):
            way = way + move * (share - _dot(bend, way) / product)
        size, fall = 1.0, _dot(slope, way)
        while (after := loss(at + size * way))[0] > now + 1e-4 * size * fall and size > 1e-12:
            size /= 2
        if after[0] >= now:
            break
        move, bend = size * way, after[1] - slope
        done = now - after[0] < 1e-5 * max(abs(now), 1)
        at, now, slope = at + move, *after
        if done:
            break
        if (product := _dot(move, bend)) > 1e-12:
            moves = [*moves, (move, bend, product)][-memory:]
    return at


def fit_ordinal(features: Iterable[dict[str, float]], grades: np.ndarray, n_grades: int, ridge: float = 0.05) -> OrdinalModel:
    """The model of greatest likelihood with a ridge penalty, from the amount of each term in every text."""
    place, row, col, value = {}, array("i"), array("i"), array("f")
    for n, feature in enumerate(features):
        for term, amount in feature.items():
            row.append(n)
            col.append(place.setdefault(term, len(place)))
            value.append(amount)
    weights, thresholds = fit_weights(np.asarray(row), np.asarray(col), np.asarray(value), len(place), grades, n_grades, ridge)
    return OrdinalModel(dict(zip(place, weights.tolist(), strict=True)), thresholds)


def fit_weights(
    row: np.ndarray, col: np.ndarray, value: np.ndarray, n_terms: int, grades: np.ndarray, n_grades: int, ridge: float = 0.05
) -> tuple[np.ndarray, tuple[float, ...]]:
    """Weights of ``n_terms`` terms and the thresholds between grades; text ``row`` has the amount ``value`` of term ``col``."""
    n, k = len(grades), n_grades - 1
    worse = grades[:, None] > np.arange(k)
    # Ordered thresholds: the first one, then logarithms of the gaps.
    share = [(worse[:, j].sum() + 0.5) / (n + 1) for j in range(k)]
    start = np.array([np.log((1 - s) / s) for s in share])
    params = np.concatenate([np.zeros(n_terms), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, first, gaps = params[: n_terms], params[n_terms], np.exp(np.minimum(params[n_terms + 1 :], 5))
        cuts = np.concatenate([[-np.inf], first + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(row, weights[col] * value, minlength=n)
        upper, lower = (1 / (1 + np.exp(np.clip(score - cuts[grades + d], -500, 500))) for d in (1, 0))
        chance = np.maximum(upper - lower, 1e-12)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = up - low
        by_cut = np.bincount(grades, -up, minlength=k + 1)[:k] + np.bincount(grades, low, minlength=k + 1)[1:]
        by_gap = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([np.bincount(col, by_score[row] * value, minlength=n_terms) + ridge * weights, by_gap[:1], by_gap[1:] * gaps])
        return -np.log(chance).sum() + ridge / 2 * _dot(weights, weights), slope

    params = minimum(loss, params)
    first, gaps = params[n_terms], np.exp(np.minimum(params[n_terms + 1 :], 5))
    thresholds = first + np.concatenate([[0], np.cumsum(gaps)])
    return params[:n_terms], tuple(thresholds.tolist())


def toxic_terms(texts: DataFrame) -> dict[str, tuple[float, bool]]:
    """Terms more frequent in toxic texts, from rows of ``text`` and ``toxic``.

    Each comes with the logarithm of how much more frequent it is, and whether it is a word and chance is
    ruled out.
    """

    @F.pandas_udf("array<string>")
    def distinct(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(set(terms_of(t))))

    n, positive = texts.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not positive or positive == n:
        return {}
    counts = texts.select("toxic", F.explode(distinct("text")).alias("word")).groupBy("word").agg(
        F.sum("toxic").cast("double").alias("a"), F.sum(1 - F.col("toxic")).cast("double").alias("b")
    )
    a, b, p, q = F.col("a"), F.col("b"), F.lit(float(positive)), F.lit(float(n - positive))
    part = lambda seen, among: F.when(seen > 0, seen * F.log(seen * n / ((a + b) * among))).otherwise(0.0)
    absent = lambda seen, among: F.when(among > seen, (among - seen) * F.log((among - seen) * n / ((n - a - b) * among))).otherwise(0.0)
    ratio = 2 * (part(a, p) + part(b, q) + absent(a, p) + absent(b, q))
    is_tied = (ratio > TIED) & ~F.endswith("word", F.lit("*"))
    more = F.log((a + 0.5) / (p + 1) / ((b + 0.5) / (q + 1)))
    terms = counts.where(a + b >= TERM_ROWS).select("word", more.alias("more"), is_tied.alias("tied")).where("more > 0")
    # The sample is bounded, and so are its words.
    return {r.word: (r.more, r.tied) for r in terms.orderBy("word").collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit grades 0 (clean), 1 (toxic) and 2 (severe) on at most ``fit_rows`` labelled rows.

    The labels only say toxic or not.  A toxic text is severe if it holds ``SEVERE_TERMS`` different
    words that chance does not explain.  Toxic rows are favoured in the sample, and the thresholds are moved
    back to their true share.  Rows without id, text or label are left out; of several labels for an id
    the highest counts.  Without toxic rows the model finds nothing toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    total, toxic = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return OrdinalModel({}, (50.0, 60.0))
    n_toxic = min(toxic, max(fit_rows // 2, fit_rows - (total - toxic)))
    n_clean = min(total - toxic, fit_rows - n_toxic)
    first = lambda label, rows: known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    picked = first(1, n_toxic).unionByName(first(0, n_clean))
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    sample = stored(texts.select("text", "toxic"), "labelled")
    terms = toxic_terms(sample)
    if not terms:
        return OrdinalModel({}, (50.0, 60.0))
    words = list(terms)
    place = {w: i for i, w in enumerate(words)}

    @F.pandas_udf("binary")
    def found(texts: pd.Series) -> pd.Series:
        count = TermCounter(place)
        return texts.map(lambda t: np.array(sorted((place[w], n) for w, n in count(t).items()), np.int32).tobytes())

    # Numbers of terms and their counts: the words themselves would fill the driver.  Stored, as an iterator works on one task at a time.
    counted = stored(sample.select("toxic", found("text").alias("terms")), "term-counts")
    rows = sorted((r["toxic"], bytes(r["terms"])) for r in counted.toLocalIterator())
    is_toxic = np.array([toxic for toxic, _ in rows], np.int64)
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(data) // 8 for _, data in rows])
    col, times = np.frombuffer(b"".join(data for _, data in rows), np.int32).reshape(-1, 2).T
    more, tied = (np.array(column) for column in zip(*terms.values(), strict=True))
    grades = is_toxic * (1 + (np.bincount(row, tied[col], len(rows)) >= SEVERE_TERMS))
    weights, thresholds = fit_weights(row, col, (np.log1p(times) * more[col]).astype(np.float32), len(words), grades, 3)
    shift = float(np.log((total - toxic) / n_clean / (toxic / n_toxic)))
    return OrdinalModel(dict(zip(words, (weights * more).tolist(), strict=True)), tuple(t + shift for t in thresholds))


def severity(text: Column, model: OrdinalModel) -> Column:
    """``expected`` severity and the ``chance`` of any toxicity for each text; null counts as empty."""

    @F.pandas_udf("expected double, chance double")
    def score(texts: pd.Series) -> pd.DataFrame:
        above = [*model.above(texts)]
        return pd.DataFrame({"expected": [sum(p) for p in above], "chance": [p[0] for p in above]}, dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document (0 clean to 2 severe), and whether it is toxic.

    The given labels hold no grades: what counts as severe follows from the number of telling words, so the
    severity partly mirrors the model itself.
    """
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", severity(F.col("text"), model).alias("s"))
    return scored.select("doc_id", F.col("s.expected").alias("expected_severity"), (F.col("s.chance") >= REJECT).alias("toxic"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that are toxic by a model fitted on ``labels``, columns as given."""
    model = fit_toxicity(docs, labels)
    return docs.where(severity(F.col("text"), model)["chance"] < REJECT)
