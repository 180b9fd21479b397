"""Surrogates keep kind, format, coreference and distinctness.

All personal data here is made up.
"""

import os
import re

import pandas as pd

from jobsift.llm import surrogates

FORMATS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "phone": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",
    "card": r"(?<!\w)\d{16}(?!\w)",
}


def test_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    docs = pd.read_parquet(os.path.join(data_dir, "documents.parquet")).set_index("doc_id")
    got = surrogates.run_surrogates(spark, data_dir).toPandas().set_index("doc_id").loc[docs.index]
    assert len(got) == len(docs) and list(got.columns) == [*docs.columns, "n_replaced"]
    pairs = {}
    for old, new, n in zip(docs.text, got.text, got.n_replaced):
        before = {kind: re.findall(pattern, old) for kind, pattern in FORMATS.items()}
        if not n:
            assert old == new and not any(before.values())
        for kind, values in before.items():
            after = re.findall(FORMATS[kind], new)
            assert len(after) == len(values)
            for a, b in zip(values, after):
                assert pairs.setdefault(a, b) == b
    assert len(pairs) > 300 and len(set(pairs.values())) == len(pairs) and not set(pairs) & set(pairs.values())


def test_odd_rows(spark):
    texts = [
        None, "", "no data", "Maria Lopez met Peter Müller. MARIA", "Ольга Иванова и Иван Петров, Maria Lopez",
        "4539 1488 0343 6467 or 4539148803436467", "a@b.co a@b.co x.y@mail.site.org", "192.168.0.1, 300.1.1.1 1.2.3.4.5",
        "x" * 100_000, "a." * 50_000, "078-05-1120", "Marianne Lopez", "+49 (30) 1234 5678",
    ]
    rows = list(enumerate(texts)) + [(3, texts[3])]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 row", "'x' n_replaced", "2 value")
    got = surrogates.replace_personal_data(df, "k").collect()
    assert len(got) == len(rows)
    new = {r.doc_id: r.text for r in got}
    for i in (0, 1, 2, 8, 9, 11):
        assert new[i] == texts[i]
    women, men = (surrogates.GIVEN_NAMES["latin", g] for g in "fm")
    a, b = re.fullmatch(r"(\w+ \w+) met (\w+ \w+)\. MARIA", new[3]).groups()
    assert a.split()[0] in set(women) - {"Maria"} and b.split()[0] in set(men) - {"Peter"}
    assert new[4].endswith(", " + a)
    assert re.fullmatch(r"[А-я]+ [А-я]{7} и [А-я]+ [А-я]{6}, .*", new[4])
    spaced, plain = new[5].split(" or ")
    for card in (spaced, plain):
        digits = [int(c) for c in card if c.isdigit()][::-1]
        assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", spaced)
    one, two, three = new[6].split()
    assert one == two != three and re.fullmatch(r"[a-z]\.[a-z]@[a-z]{4}\.example\.com", three)
    assert new[7].startswith("10.") and new[7].endswith(", 300.1.1.1 1.2.3.4.5")
    assert re.fullmatch(r"\d{3}-\d{2}-\d{4}", new[10]) and new[10] != texts[10]
    assert re.fullmatch(r"\+49 \(\d\d\) \d{4} \d{4}", new[12]) and new[12] != texts[12]
    again = {r.doc_id: r.text for r in surrogates.replace_personal_data(df, "k").collect()}
    other = {r.doc_id: r.text for r in surrogates.replace_personal_data(df, "other").collect()}
    assert again == new and other[3] != new[3]
    assert surrogates.replace_personal_data(df.limit(0), "k").count() == 0


def test_clashes_are_drawn_again(spark):
    # Far more names of this form than the 21 * 5 surrogates of "Xa" could serve by chance alone.
    values = [f"a{i}@b.co" for i in range(10)] + [f"{c}@b.co" for c in "bcdfghjklmnpqrstv"]
    got = surrogates.assign_surrogates(spark.createDataFrame([(v,) for v in values * 2], "value string"), "k").collect()
    assert {r.value for r in got} == set(values) and len(got) == len(values)
    assert len({r.surrogate for r in got} | set(values)) == 2 * len(values)


def test_names_and_numbers_in_running_text(spark):
    # Made-up people and numbers.
    text = "John Smith called Maria Lopez. Lopez agreed, said Dr. Weber. Call (555) 555-0100 or 555-555-0100 or +15555550100. Weber will."
    df = spark.createDataFrame([(1, text), (2, "The Old River ran past.")], "doc_id long, text string")
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(df, "key").collect()}
    changed = rows[1].text
    for old in ("John", "Smith", "Maria", "Lopez", "Weber", "555-0100", "5555550100"):
        assert old not in changed, (old, changed)
    found = re.fullmatch(
        r"\w+ \w+ called \w+ (\w+)\. (\w+) agreed, said Dr\. (\w+)\. Call \(\d{3}\) \d{3}-\d{4} or \d{3}-\d{3}-\d{4} or \+\d{11}\. (\w+) will\.", changed
    )
    assert found and found[1] == found[2] and found[3] == found[4]
    assert rows[2].text == "The Old River ran past."


def test_full_formats_end(spark):
    # Made-up people who share a surname that few letters can replace.
    names = [f"{given} Łł" for given in surrogates.GIVEN_NAMES["latin", "f"]]
    df = spark.createDataFrame([(n,) for n in names], "value string")
    got = surrogates.assign_surrogates(df, "key").collect()
    assert len({r.surrogate for r in got}) == len(names) and not {r.surrogate for r in got} & set(names)
