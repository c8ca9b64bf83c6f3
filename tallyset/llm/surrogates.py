"""Personal data replaced by made-up values of the same kind.

E-mail addresses, phone and card numbers, IP addresses, identity numbers, access tokens and the names
of people addressed by a title are found by patterns.  Each distinct value gets one surrogate for the
whole corpus, drawn from a keyed hash: the same value always reads the same afterwards, and no two
values share a surrogate or get a value that really occurs.  Surrogates keep the punctuation, case,
script and length of what they replace, names their gender, and valid card numbers stay valid.

Everything here is a Spark expression; no Python runs on the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.llm.common import stored
from tallyset.sources.tables import read_table

#: Names the surrogates of a corpus; pass a secret of your own to keep them from being recomputed.
KEY = "tallyset"

#: Pattern of each kind, tried in this order where several could start.
PATTERNS = {
    "email": r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@[\p{L}\p{M}\p{N}-]++(?:\.[\p{L}\p{M}\p{N}-]++)+",
    "token": r"(?<![\p{L}\p{N}])(?=[A-Fa-f]*\d)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![\p{L}\p{N}])",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
    # Ten digits with or without a leading 1; then an area code with a leading 0, and five pairs.
    r"|(?<![\d+]|\d[.-])(?:1[ .-])?(?:\d{3}[ .-]\d{3}[.-]|[2-9]\d{2} [2-9]\d{2} )\d{4}(?!-?\d)"
    r"|(?<![\d+]|\d[.-])(?=(?:0[1-9]\d{0,3}[ /-]|\(0[1-9]\d{0,3}\) ?)\d{3})\(?0(?:[ /)-]{0,2}\d){8,11}(?!-?\d)"
    r"|(?<![\d+]|\d[.-])0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})(?![.-]?\d)",
    "card": r"(?<![\d.+-])\d(?:[ -]?\d){12,18}(?![\d])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "identity": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
}
FOUND = "|".join(PATTERNS.values())

#: Forms of address by the gender they tell.
MALE_TITLES = "Mr|Herr|Herrn|Monsieur|Señor|Господин|господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Señorita|Госпожа|госпожа"
OTHER_TITLES = "Dr|Prof"
NAME = r"\p{Lu}(?:[\p{L}\p{M}]+|['’][\p{L}\p{M}]{2,})(?:['’-]\p{Lu}[\p{L}\p{M}]+)*"
INITIALS = r"(?:\p{Lu}\. ?)*"
#: Every text with personal data has a match of this much cheaper pattern.
HINT = rf"[0-9@]|(?:{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES})\.? \p{{Lu}}"
ADDRESSED = rf"(?<!\p{{L}})(?:{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES})\.? {INITIALS}{NAME}(?: {INITIALS}{NAME})?(?!\p{{L}})"

#: Syllables and endings that surrogate names are built from, by script.
SYLLABLES = {
    "latin": ["mar", "el", "lin", "tor", "ben", "sal", "dor", "vin", "ros", "cal", "mir", "hel", "jon", "nad", "per", "wil"],
    "cyrillic": ["мар", "ел", "лин", "тор", "бор", "сал", "дан", "вин", "рос", "кал", "мир", "лад", "ник", "над", "пер", "вол"],
}
ENDINGS = {
    ("latin", "male"): ["o", "us", "an", "ert"],
    ("latin", "female"): ["a", "ia", "ina", "elle"],
    ("latin", "given"): ["e", "is", "en", "ey"],
    ("latin", "surname"): ["son", "well", "berg", "ford"],
    ("cyrillic", "male"): ["ан", "ий", "ей", "ир"],
    ("cyrillic", "female"): ["а", "ия", "ина", "ья"],
    ("cyrillic", "given"): ["и", "ень", "ик", "ай"],
    ("cyrillic", "surname"): ["енко", "ич", "ук", "ян"],
}
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"]


def _letters(first: int, last: int) -> str:
    return "".join(map(chr, range(first, last + 1)))


#: What replaces the letters and digits outside ``ALPHABETS``, by the first pattern that they match.
OTHER_ALPHABETS = {
    r"\p{N}": ALPHABETS[0],
    r"[\p{IsCyrillic}&&\p{Lu}]": ALPHABETS[4],
    r"\p{IsCyrillic}": ALPHABETS[3],
    r"[\p{IsGreek}&&\p{Lu}]": ALPHABETS[6],
    r"\p{IsGreek}": ALPHABETS[5],
    r"[\p{IsArmenian}&&\p{Lu}]": _letters(0x531, 0x556),
    r"\p{IsArmenian}": _letters(0x561, 0x586),
    r"\p{IsHebrew}": _letters(0x5D0, 0x5EA),
    r"\p{IsArabic}": _letters(0x628, 0x63A),
    r"\p{IsDevanagari}": _letters(0x915, 0x939),
    r"\p{IsThai}": _letters(0xE01, 0xE2E),
    r"\p{IsGeorgian}": _letters(0x10D0, 0x10F0),
    r"\p{IsHiragana}": _letters(0x3042, 0x3062),
    r"\p{IsKatakana}": _letters(0x30A2, 0x30C2),
    r"\p{IsHan}": _letters(0x4E00, 0x4FFF),
    r"\p{IsHangul}": _letters(0xAC00, 0xADFF),
    r"\p{Lu}": ALPHABETS[2],
    r"\p{L}": ALPHABETS[1],
}
#: Draws after which surrogates get longer: there may be more values of a form than it has surrogates.
DRAWS = 3
#: Passes in a row that may settle no value before the search is given up.
IDLE = 12


def _people(text: Column) -> Column:
    """``kind`` and ``value`` of each part of the names that follow a title."""

    def parts(addressed: Column) -> Column:
        title = F.substring_index(addressed, " ", 1)
        names = F.regexp_extract_all(F.substring(addressed, F.length(title) + 2, F.length(addressed)), F.lit(NAME), F.lit(0))
        gender = F.when(title.rlike(f"^(?:{MALE_TITLES})"), "male").when(title.rlike(f"^(?:{FEMALE_TITLES})"), "female").otherwise("given")
        return F.transform(
            names, lambda n, i: F.struct(F.when((i == 0) & (F.size(names) > 1), gender).otherwise("surname").alias("kind"), n.alias("value"))
        )

    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(ADDRESSED), F.lit(0)), parts))


def _marked(rows: DataFrame) -> DataFrame:
    """``rows`` (``row``, ``text``) with ``pattern``, which finds all personal data of the text, and ``found``, its kinds and values in order.

    A name given with a title is also found where it stands alone in the same text, and so are initials before it.
    """
    people = rows.withColumn("people", _people(F.col("text")))
    # A name comes before those that it starts with.
    names = F.concat(F.lit("(?:"), F.array_join(F.sort_array(F.array_distinct(F.col("people.value")), asc=False), "|"), F.lit(r")(?!\p{L})"))
    initial = F.concat(F.lit(rf"|(?<!\p{{L}})\p{{Lu}}(?=\. ?{INITIALS}"), names, F.lit(")"))
    pattern = F.when(F.size("people") > 0, F.concat(F.lit(FOUND + r"|(?<!\p{L})"), names, initial)).otherwise(F.lit(FOUND))

    def kind(value: Column) -> Column:
        named = F.element_at(F.filter("people", lambda p: p["value"] == value), 1)["kind"]
        found = F.when(value.rlike(r"^\p{Lu}$"), "initial").when(value.rlike(r"^[^\d@]+$"), named)
        for name, one in PATTERNS.items():
            found = found.when(value.rlike(f"^(?:{one})$"), name)
        return F.coalesce(found, F.lit("other"))

    hits = F.regexp_extract_all("text", "pattern", F.lit(0))
    found = F.transform(hits, lambda v: F.struct(kind(v).alias("kind"), v.alias("value")))
    return people.withColumn("pattern", pattern).withColumn("found", F.coalesce(found, F.array().cast("array<struct<kind:string,value:string>>"))).drop("people")


def _draw(stream: Column, place: Column, choices: Column | int) -> Column:
    """A number below ``choices`` from byte ``place`` of a hash in hex."""
    return (F.conv(F.substring(stream, (place % 63) * 2 + 1, F.lit(4)), 16, 10).cast("int") % choices).cast("int")


def _alike(value: Column, stream: Column, hexadecimal: bool = False) -> Column:
    """``value`` with each letter or digit replaced by one of its own alphabet, or a plain one where that is not listed."""
    alphabets = ["0123456789", "abcdef", "ABCDEF"] if hexadecimal else ALPHABETS

    def swap(place: Column) -> Column:
        char = F.substring(value, place, F.lit(1))
        letters = F.when(~char.rlike(r"[\p{L}\p{N}]"), None)
        for known in alphabets:
            letters = letters.when(F.position(char, F.lit(known)) > 0, known)
        for pattern, others in OTHER_ALPHABETS.items():
            letters = letters.when(char.rlike(pattern), others)
        return F.coalesce(F.substring(letters, _draw(stream, place, F.length(letters)) + 1, F.lit(1)), char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), swap), "")


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a string of digits."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(places, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d))


def _syllables(script: str, stream: Column) -> Callable[[Column], Column]:
    """Picks the syllable at a place of a surrogate name."""
    syllables = F.array(*map(F.lit, SYLLABLES[script]))
    return lambda place: syllables[_draw(stream, place * 2, len(SYLLABLES[script]))]


def _surrogate(key: str) -> Column:
    """A surrogate for the columns ``kind`` and ``value``; another one for each ``attempt``."""
    value, kind = F.col("value"), F.col("kind")
    seeded = lambda *parts: F.sha2(F.concat_ws("\n", F.lit(key), kind, F.col("attempt").cast("string"), *parts), 512)
    stream = seeded(value)
    more = (F.col("attempt") / DRAWS).cast("int")
    longer = lambda part, by: F.concat(part, F.repeat(by, more))
    user, domain = longer(F.substring_index(value, "@", 1), F.lit("a")), F.substring_index(value, "@", -1)
    top = F.substring_index(domain, ".", -1)
    host = F.substring(domain, F.lit(1), F.length(domain) - F.length(top))
    # All addresses of a domain keep one domain.
    domain_stream = F.sha2(F.concat_ws("\n", F.lit(key), domain), 512)
    email = F.concat(_alike(user, stream), F.lit("@"), _alike(host, domain_stream), top)
    octets = [(_draw(stream, F.lit(8 * k), 254) + 1).cast("string") for k in range(4)]
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)|^1(?=[ .-])|^\(?0|^", 0)
    phone = F.concat(code, _alike(longer(F.substring(value, F.length(code) + 1, F.length(value)), F.lit("0")), stream))
    changed = F.concat(F.substring(value, 1, 1), _alike(F.substring(value, F.lit(2), F.length(value)), stream))
    digits = lambda number: F.regexp_replace(number, r"\D", "")
    body = F.substring(changed, F.lit(1), F.length(changed) - 1)
    check = (10 - _luhn(F.concat(digits(body), F.lit("0"))) % 10) % 10
    card = F.when(_luhn(digits(value)) % 10 == 0, F.concat(body, check.cast("string"))).otherwise(changed)
    name = None
    for (script, role), endings in ENDINGS.items():
        middle = F.transform(F.sequence(F.lit(0), F.col("attempt")), _syllables(script, stream))
        built = F.initcap(F.concat(F.array_join(middle, ""), F.array(*map(F.lit, endings))[_draw(stream, F.lit(60), 4)]))
        built = F.when(value == F.upper(value), F.upper(built)).otherwise(built)
        fits = (kind == role) & value.rlike(r"^\p{IsLatin}" if script == "latin" else r"^\p{IsCyrillic}")
        name = F.when(fits, built) if name is None else name.when(fits, built)
    return (
        F.when(kind == "email", email)
        .when(kind == "token", _alike(value, stream, hexadecimal=True))
        .when(kind == "phone", phone)
        .when(kind == "card", card)
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "initial", _alike(value, stream))
        .when(kind == "identity", _alike(longer(value, F.lit("0")), stream))
        .otherwise(F.coalesce(name, _alike(longer(value, F.right(value, F.lit(1))), stream)))
    )


def surrogate_table(entities: DataFrame, key: str = KEY) -> DataFrame:
    """One ``surrogate`` for each distinct ``kind`` and ``value``, none of them shared or a value that occurs.

    Values whose surrogate clashes draw again until none does; only they take part in further passes.
    Initials only have to change: there are no more of them than letters.  Raises an error if no more values
    can be settled.
    """
    entities = stored(entities.select("kind", "value").distinct(), "entities")
    originals = entities.select(F.col("value").alias("surrogate")).distinct()
    pending, settled, attempt, idle = entities, None, 0, 0
    while True:
        drawn = stored(pending.withColumn("attempt", F.lit(attempt)).withColumn("surrogate", _surrogate(key)), "drawn")
        free = drawn.where("kind <> 'initial'").join(originals, "surrogate", "left_anti")
        if settled is not None:
            free = free.join(settled.select("surrogate"), "surrogate", "left_anti")
        first = free.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("first"))
        initials = drawn.where("kind = 'initial' AND surrogate <> value").select("kind", "value", "surrogate")
        won = stored(first.select("first.kind", "first.value", "surrogate").unionByName(initials), "surrogates")
        settled = won if settled is None else settled.unionByName(won)
        pending = drawn.select("kind", "value").join(won, ["kind", "value"], "left_anti")
        if pending.isEmpty():
            return settled
        idle = idle + 1 if won.isEmpty() else 0
        if idle == IDLE:
            raise RuntimeError(f"no surrogate is left for values such as {pending.first().asDict()['kind']!r} ones")
        attempt += 1


def replace_personal_data(docs: DataFrame, key: str = KEY) -> DataFrame:
    """``docs`` with surrogates in ``text``, all rows and columns as given; a null text stays null.

    Texts without any digit, @ or title are passed on as they are read.  The others meet their
    surrogates by a hash of what they hold, so one value in a third of all texts is looked up once per
    distinct list.
    """
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    some = F.size("found") > 0
    # The given columns travel in one, so that no name of theirs can clash.
    marked = _marked(docs.where(hinted).select(F.struct("*").alias("row"), F.col("text").alias("text")))
    # Texts that hold nothing after all get keys of their own, so that they spread over all tasks.
    marked = marked.withColumn("list", F.when(some, F.sha2(F.to_json("found"), 256)).otherwise(F.xxhash64("text").cast("string")))
    marked = stored(marked, "marked")
    lists = marked.where(some).groupBy("list").agg(F.first("found").alias("found"))
    lists = stored(lists.select("list", F.posexplode("found").alias("place", "entity")).select("list", "place", "entity.*"), "mentions")
    chosen = lists.join(surrogate_table(lists, key), ["kind", "value"])
    chosen = chosen.groupBy("list").agg(F.sort_array(F.collect_list(F.struct("place", "surrogate")))["surrogate"].alias("new"))
    between = F.split("text", F.col("pattern"), -1)
    woven = F.flatten(F.zip_with(between, F.col("new"), lambda old, new: F.array(old, F.coalesce(new, F.lit("")))))
    text = F.when(F.col("new").isNull(), F.col("text")).otherwise(F.array_join(woven, ""))
    changed = marked.join(chosen, "list", "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")
    return docs.where(~hinted).unionByName(changed)


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    return replace_personal_data(read_table(spark, folder, "documents"))
