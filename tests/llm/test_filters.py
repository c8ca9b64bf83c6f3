"""Toxicity grades and surrogates for personal data; all texts, names and numbers are made up."""

import random

import numpy as np

from tallyset.llm.surrogates import replace_personal_data, surrogate_table
from tallyset.llm.toxicity import drop_toxic, fit_ordinal


def test_ordinal_fit_recovers_the_order_of_grades():
    rng = np.random.default_rng(1)
    counts = rng.poisson(1.0, (4000, 3))
    score = counts @ np.array([1.5, 0.7, 0.0]) + rng.logistic(size=4000)
    grades = (score > 2).astype(int) + (score > 4)
    rows = [{w: float(n) for w, n in zip("abc", row, strict=True) if n} for row in counts]
    model = fit_ordinal(rows[:3000], grades[:3000], 3)
    assert abs(model.weights["a"] - 1.5) < 0.2 and abs(model.weights["c"]) < 0.15
    assert np.allclose(model.thresholds, (2, 4), atol=0.3)


def _corpus(pick, n):
    plain, rude = [f"word{i}" for i in range(300)], ["blarg", "fnord", "zonk", "grumf"]
    for i in range(n):
        toxic = i % 6 == 0
        text = [pick.choice(plain) for _ in range(60)] + [pick.choice(rude) for _ in range(4 if toxic else 0)]
        yield i, " ".join(pick.sample(text, len(text))), int(toxic)


def test_toxic_rows_that_were_not_labelled_are_dropped(spark):
    rows = [*_corpus(random.Random(3), 600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (600, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows[:300]] + [(None, 1), (7, None)], "doc_id long, toxic int")
    kept = {r.doc_id for r in drop_toxic(docs, labels).collect()}
    assert kept == {i for i, _, toxic in rows if not toxic} | {None, 600}
    assert drop_toxic(docs.limit(0), labels).count() == 0 and drop_toxic(docs, labels.limit(0)).count() == 602


TEXTS = [
    "Mr John Smith wrote to a.b@mail7.example.com. Smith called +1 (017) 555-7713, card 4111 1111 1111 1111.",
    "Frau Anna Müller, 10.0.0.1, token 04dbebab91ab85687d33eeaaf9ac699e1188f962, 123-45-6789, a.b@mail7.example.com",
    "Господин Иван Петров и Иван.", "clean 12 text, version 3.4 @ home", "", None, "10.0.0.1",
]


def test_surrogates_keep_form_and_identity(spark):
    docs = spark.createDataFrame([(i, t, "k", "v") for i, t in enumerate(TEXTS)], "doc_id long, text string, kind string, value string")
    done = replace_personal_data(docs)
    assert done.columns == docs.columns
    new = {r.doc_id: r.text for r in done.collect()}
    assert [new[i] for i in (3, 4, 5)] == TEXTS[3:6]
    joined = " ".join(t for t in new.values() if t)
    for value in ("John", "Smith", "a.b@mail7", "555-7713", "4111 1111", "Anna", "Müller", "10.0.0.1", "04dbebab", "123-45-6789", "Иван", "Петров"):
        assert value not in joined
    title, given, surname = new[0].split()[:3]
    assert title == "Mr" and new[0].count(surname) == 2 and given.istitle()
    assert new[0].split()[5].rstrip(".") == new[1].split()[-1] and new[6] in new[1]
    assert new[2].split()[1] == new[2].split()[-1].rstrip(".")
    digits = [int(c) for c in new[0].split("card ")[1] if c.isdigit()]
    assert (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0
    assert replace_personal_data(docs.limit(0)).count() == 0


def test_no_two_values_share_a_surrogate(spark):
    names = spark.range(3000).selectExpr("'female' AS kind", "concat('Name', translate(id, '0123456789', 'abcdefghij')) AS value")
    table = surrogate_table(names)
    assert table.count() == table.select("surrogate").distinct().count() == 3000
    assert table.join(names.selectExpr("value AS surrogate"), "surrogate").count() == 0


def test_every_script_gets_surrogates(spark):
    # Made-up addresses and names.
    values = ["用户@例子.com", "李雷@qq.com", "jürgen@bücher.de", "संपर्क@उदाहरण.com", "Արամ", "_@a.com", *(f"{c}@b.com" for c in "abcdefghijklmnopqrstuvwxyz")]
    entities = spark.createDataFrame([("email" if "@" in v else "surname", v) for v in values], "kind string, value string")
    new = {r.value: r.surrogate for r in surrogate_table(entities).collect()}
    assert set(new) == set(values) and len({*new.values()} | {*values}) == 2 * len(values)
    assert not set("用户例子李雷üԱրամ") & set(new["用户@例子.com"] + new["李雷@qq.com"] + new["jürgen@bücher.de"] + new["Արամ"])
    assert new["用户@例子.com"].endswith(".com") and new["Արամ"].istitle()


def test_usual_forms_of_phone_numbers_and_names_are_found(spark):
    # Made-up numbers and names.
    phones = ["743-555-3824", "1-800-555-3824", "743.555.3824", "743 555 3824", "020 7946 0958", "0171 1234567", "(030) 1234567", "01 23 45 67 89"]
    people = ["John McDonald", "O'Brien", "Seán O’Brien", "J. Smith", "SMITH", "J.R. Tolkon", "John F. Kennard", "Anna Smith-Jones"]
    plain = ["on 01-02-2024 10:30", "2024-01-15 to 2024-02-15", "pages 100-200, 0.123 456", "Mr said so"]
    texts = [f"Call {p}, or 2 more." for p in phones] + [f"Then Mr {p}'s dog left." for p in people] + plain
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    new = {r.doc_id: r.text for r in replace_personal_data(docs).collect()}
    for i, text in enumerate(texts[: len(phones)]):
        assert new[i] != text and new[i].startswith("Call ") and new[i].endswith(", or 2 more.") and len(new[i]) == len(text)
    for i, person in enumerate(people, len(phones)):
        assert new[i].startswith("Then Mr ") and new[i].endswith("'s dog left.")
        left = new[i][8:-12].replace(".", " ").split()
        assert not set(left) & set(person.replace(".", " ").split()) and len(left) == len(person.replace(".", " ").split()), new[i]
    assert new[len(phones) + 4][8:-12].isupper()
    assert [new[i] for i in range(len(phones) + len(people), len(texts))] == plain


def test_toxic_texts_of_a_rare_language_are_found(spark):
    # Made-up languages, the second with a few labelled toxic rows only.
    pick = random.Random(6)
    languages = [([f"word{i}" for i in range(300)], ["blarg", "fnord", "zonk"]), ([f"mot{i}" for i in range(300)], ["krotz", "plumf", "quarv"])]
    rows = []
    for i in range(1200):
        rare, toxic = i % 8 == 0, i % 5 == 0
        plain, rude = languages[rare]
        rows.append((i, " ".join(pick.choices(plain, k=60) + (pick.sample(rude, 2) if toxic else [])), int(toxic), rare))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t, _ in rows[:300]], "doc_id long, toxic int")
    kept = {r.doc_id for r in drop_toxic(docs, labels).collect()}
    for language in (False, True):
        held_out = [(i, toxic) for i, _, toxic, rare in rows[300:] if rare == language]
        assert sum(i not in kept for i, toxic in held_out if toxic) >= 0.9 * sum(toxic for _, toxic in held_out)
        assert sum(i not in kept for i, toxic in held_out if not toxic) <= 0.02 * len(held_out)
