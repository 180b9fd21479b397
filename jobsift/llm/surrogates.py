"""Replace personal data by made-up values of the same kind and format.

E-mail addresses, phone numbers, IPv4 addresses, card numbers, social security
numbers and personal names are found by pattern.  Every distinct value gets one
surrogate in all documents, so mentions of the same person stay connected, and
no two values share one.  Surrogates follow from a secret key: the same key
gives the same ones again, and without it they can't be traced back.

* Digits become digits, letters letters of the same case and script, vowels
  vowels; punctuation, country codes and word lengths stay.
* Given names are replaced by others of the same gender and script.
* Card numbers that pass the Luhn check still do; addresses move to the
  reserved domain ``example.com`` and the private network 10.0.0.0/8.

A surrogate that is also a real value of the corpus, or that another value has
already, is drawn again until all are distinct.  Everything runs as built-in
DataFrame functions.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.session import materialize
from jobsift.sources.tables import read_table

# Given names by script and gender.
GIVEN_NAMES = {
    ("latin", "f"): (
        "Maria Anna Laura Sophie Emma Julia Elena Claire Ingrid Carmen Alice Helen Mary Patricia Jennifer Linda Elizabeth "
        "Barbara Susan Jessica Sarah Karen Nancy Lisa Margaret Sandra Ashley Emily Michelle Amanda Rachel Olivia Isabella "
        "Charlotte Amelia Lucia Marta Camille Chloe Hannah Lena Petra Monika Katharina"
    ).split(),
    ("latin", "m"): (
        "Peter Thomas Martin Pablo Lucas Henri Stefan Carlos David Robert Oliver James John Michael William Richard Joseph "
        "Charles Daniel Matthew Anthony Mark Steven Paul Andrew Joshua Kevin Brian George Edward Jacob Ryan Eric Noah Liam "
        "Benjamin Samuel Henry Jose Juan Luis Miguel Pierre Antoine Hans Klaus Wolfgang"
    ).split(),
    ("cyrillic", "f"): "Мария Анна Елена Ольга Наталья Ирина Татьяна Светлана".split(),
    ("cyrillic", "m"): "Иван Пётр Сергей Алексей Дмитрий Андрей Михаил Николай".split(),
    ("greek", "f"): "Μαρία Ελένη Κατερίνα Σοφία Άννα Ιωάννα".split(),
    ("greek", "m"): "Γιώργος Νίκος Δημήτρης Κώστας Γιάννης Παύλος".split(),
}
_ANY_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
# Forms of address, which stay as they are.
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora"]
_TITLE = rf"(?:{'|'.join(TITLES)})\.?"
_SURNAME = r"\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
# Draws that keep a value's format; once it is full, surrogates get longer.
FORMAT_DRAWS = 8

# Kinds of personal data in the order in which they are tried at each place.
# Each starts where no longer word or number goes on, and is bounded in length.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "phone": (
        r"(?<![\w+])\+\d{1,3}(?:[ .-]?\(\d{1,4}\)|[ .-]\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
        r"|(?<![\w+])\+\d{8,15}(?!\d)"
        r"|(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-]|\.\d)"
    ),
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    "card": r"(?<![\w.-])(?:\d{4}[ -]?){3}\d{4}(?![\w-]|\.\d)",
    "ssn": r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-]|\.\d)",
    "name": rf"(?<![\p{{L}}\d])(?:{_ANY_NAME}|{_TITLE}) {_SURNAME}(?![\p{{L}}\d])",
}
ENTITY = "|".join(PATTERNS.values())

# Characters that are replaced by others of their group.
_GROUPS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "àáâãäèéêëìíîïòóôõöùúûü",
    "ÀÁÂÃÄÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)


def _scrambled(text: Column, seed: Column) -> Column:
    """``text`` with every letter and digit replaced within its group."""

    def swap(c: Column, i: Column) -> Column:
        out = c
        for group in _GROUPS:
            at = F.pmod(F.xxhash64(seed, i), F.lit(len(group))).cast("int") + 1
            out = F.when(F.instr(F.lit(group), c) > 0, F.substring(F.lit(group), at, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), swap), "")


def _luhn(value: Column) -> Column:
    """Luhn sum modulo ten of the digits of ``value``; 0 for a valid card number."""
    digits = F.reverse(F.transform(F.split(F.regexp_replace(value, r"\D", ""), ""), lambda c: c.cast("int")))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10


def _draw(values: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate`` for ``kind``, ``value`` and ``attempt``."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "value", "attempt").cast("binary"), 256)
    values = values.withColumn("seed", seed).withColumn("drawn", _scrambled(F.col("value"), F.col("seed")))
    value, drawn = F.col("value"), F.col("drawn")

    host = F.when(value.rlike(r"@[^.]+\.[^.]+$"), "example.com").otherwise(
        F.concat(F.regexp_extract(drawn, r"@([^.]+)", 1), F.lit(".example.com"))
    )
    # Very short names before the @ run out; after some draws they get longer.
    longer = F.expr("left(seed, greatest(0, attempt - 4))")
    email = F.concat(F.substring_index(drawn, "@", 1), longer, F.lit("@"), host)
    country = F.regexp_extract(value, r"^\+\d{1,3}", 0)
    phone = F.concat(country, F.substring(drawn, F.length(country) + 1, F.length(drawn)))
    octet = lambda i: F.pmod(F.xxhash64("seed", F.lit(i)), F.lit(254)) + 1
    ip = F.concat_ws(".", F.lit("10"), octet(1), octet(2), octet(3))
    # The last digit mends the check sum of numbers that had a right one.
    last = F.pmod(F.substring(drawn, -1, 1).cast("int") - _luhn(drawn), F.lit(10))
    card = F.when(_luhn(value) == 0, F.concat(F.expr("left(drawn, length(drawn) - 1)"), last)).otherwise(drawn)

    given = F.lit(None).cast("string")
    for names in GIVEN_NAMES.values():
        others = F.array_remove(F.array(*map(F.lit, names)), F.substring_index(value, " ", 1))
        at = F.pmod(F.xxhash64("seed", F.lit("given")), F.size(others)).cast("int")
        given = F.when(F.substring_index(value, " ", 1).isin(names), F.get(others, at)).otherwise(given)
    title = F.when(value.rlike(f"^{_TITLE} "), F.substring_index(value, " ", 1))
    name = F.concat_ws(" ", F.coalesce(given, title), F.substring_index(drawn, " ", -1))

    kinds = {"email": email, "phone": phone, "ip": ip, "card": card, "name": name}
    surrogate = drawn
    for kind, column in kinds.items():
        surrogate = F.when(F.col("kind") == kind, column).otherwise(surrogate)
    # Where so many draws have clashed, the format has no free values left.
    extra = F.expr(f"left(seed, greatest(0, attempt - {FORMAT_DRAWS - 1}))")
    letters, digits = F.translate(extra, "0123456789", "ghijklmnop"), F.translate(extra, "abcdef", "123456")
    extra = F.when(F.col("kind") == "email", "").when(F.col("kind") == "name", letters).otherwise(digits)
    return values.withColumn("surrogate", F.concat(surrogate, extra)).drop("seed", "drawn")


def entity_kind(value: Column) -> Column:
    """The first kind whose pattern fits the whole value."""
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value, kind, surrogate`` for the distinct ``value`` of all rows.

    Surrogates are distinct and none is a value itself.  Values that clash are
    drawn again; of two with the same surrogate the smaller value keeps it.
    After ``FORMAT_DRAWS`` draws surrogates get longer with each, so this ends
    however few values a format has.
    """
    values = values.select("value").distinct().withColumn("kind", entity_kind(F.col("value")))
    done = materialize(_draw(values.withColumn("attempt", F.lit(0)), key), "surrogates")
    while True:
        taken = done.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        order = Window.partitionBy("surrogate").orderBy("attempt", "value")
        judged = done.withColumn("place", F.row_number().over(order)).join(taken, "surrogate", "left")
        clash = (F.col("place") > 1) | F.col("real").isNotNull()
        judged = materialize(judged.select(*done.columns, clash.alias("clash")), "surrogate-clashes")
        if judged.filter("clash").isEmpty():
            return done.drop("attempt")
        again = judged.filter("clash").select("value", "kind", (F.col("attempt") + 1).alias("attempt"))
        kept = judged.filter("NOT clash").drop("clash")
        done = materialize(kept.unionByName(_draw(again, key)), "surrogates")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and last ``n_replaced``.

    A surname that a text mentions again by itself is replaced by that of the
    surrogate.  Texts without personal data, NULL and empty ones included, stay
    as they are.  Repeated rows are changed alike.  Only the texts with personal data
    are stored and joined with the surrogates.
    """
    docs = docs.drop("n_replaced")
    found = F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))
    clean = docs.filter(~found).withColumn("n_replaced", F.lit(0))
    marked = docs.filter(found).select(F.struct(*docs.columns).alias("doc"))
    marked = marked.withColumns({
        "row": F.monotonically_increasing_id(),
        "values": F.regexp_extract_all("doc.text", F.lit(ENTITY), F.lit(0)),
        "gaps": F.split("doc.text", ENTITY, -1),
    })
    marked = materialize(marked, "personal-data")
    mentions = marked.select("row", F.explode(F.array_distinct("values")).alias("value"))
    pairs = mentions.join(assign_surrogates(mentions, key), "value")
    known = pairs.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("known"))
    # The gaps are one more than the values, so the last value is NULL.
    surname = lambda name: F.substring_index(name, " ", -1)
    names = F.filter(F.map_entries("known"), lambda e: e["key"].rlike(f"^(?:{PATTERNS['name']})$"))

    def renamed(gap: Column, entry: Column) -> Column:
        alone = F.concat(F.lit(r"(?<![\p{L}\d])"), surname(entry["key"]), F.lit(r"(?![\p{L}\d])"))
        return F.regexp_replace(gap, alone, surname(entry["value"]))

    gaps = F.transform("gaps", lambda gap: F.aggregate("names", gap, renamed))
    parts = F.zip_with(gaps, "values", lambda gap, v: F.concat(gap, F.coalesce(F.col("known")[v], F.lit(""))))
    text = F.array_join(parts, "")
    changed = marked.join(known.withColumn("names", names), "row").select(
        *[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns],
        F.size("values").alias("n_replaced"),
    )
    return clean.unionByName(changed)


def run_surrogates(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates for personal data.

    Without a ``key``, that of the environment variable ``SURROGATE_KEY`` is
    taken, or a random one that nobody can use to link this run with others.
    """
    key = key or os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return replace_personal_data(read_table(spark, data_dir, "documents"), key)
