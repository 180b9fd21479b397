"""Repair of conversations against a search over all edit sequences."""

import itertools
import random
import re

from jobsift.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string"


def least(turns):
    """The least (cost, edits) by trying every sequence of up to n + 2 edits."""
    found = []
    for size in range(len(turns) + 3):
        for edits in itertools.product("DIKR", repeat=size):
            if sum(e != "I" for e in edits) != len(turns):
                continue
            own, roles, cost = iter(turns), [""], 0
            for e in edits:
                initial, fault = next(own) if e != "I" else ("", None)
                if e == "K":
                    roles = [r + (initial or "?") for r in roles]
                elif e != "D":
                    roles = [r + new for r in roles for new in "ua"]
                if e in "KR" and fault in ("blank", "duplicate"):
                    cost += 1000
                cost += {"K": 0, "R": 3, "D": 4, "I": 3}[e] + (3 if fault == "truncated" and e != "D" else 0)
            if any(re.fullmatch("(s?(ua)+)?", r) for r in roles):
                found.append((cost, "".join(edits)))
    return min(found)


def test_parse_finds_the_cheapest_edits():
    rng = random.Random(2)
    for _ in range(60):
        turns = [(rng.choice(["s", "u", "a", "x", ""]), rng.choice([None, None, None, "blank", "truncated"])) for _ in range(rng.randint(0, 4))]
        stacks = cr.parse(turns)
        assert min(stacks[top] for top in cr.ACCEPTED if top in stacks) == least(turns), turns


def test_long_conversation_in_many_runs(spark):
    # Made-up turns; one conversation has most of them.
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 1, i % 40]), i, rng.choice(["user", "assistant", "system"]), f"Line {i}{rng.choice(['.', ''])}") for i in range(600)]
    turns = spark.createDataFrame(rows, SCHEMA)
    whole = sorted(map(tuple, cr.summarise_repairs(cr.repair_conversations(turns)).collect()))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        cut = sorted(map(tuple, cr.summarise_repairs(cr.repair_conversations(turns.repartition(5))).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert whole == cut
    for conv, *_, cost, audit, _ in whole:
        own = [(r[2][0], None if r[3][-1] == "." else "truncated") for r in rows if r[0] == conv]
        stacks = cr.parse(own)
        assert (cost, audit) == min(stacks[top] for top in cr.ACCEPTED if top in stacks)


def test_edits(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "user", "Are you there?"), (1, 2, "assistant", "Yes."),
        (None, None, None, None), (None, None, None, None), (2, 5, "user", " \n"), (3, 1, "user", "a."), (3, 4, "assistant", "b"),
        (4, 1, "user", "a."), (4, 1, "user", "a."), (4, 2, "assistant", "b" * 200_000 + "."),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' fault", "1 part")
    edits = cr.repair_conversations(turns)
    first = edits.filter("conv_id = 1").orderBy("part", "run", "at").select("edit", "role", "new_role", "text").collect()
    assert [tuple(r) for r in first] == [
        ("K", "user", "user", "Hello."), ("I", None, "assistant", None), ("K", "user", "user", "Are you there?"),
        ("K", "assistant", "assistant", "Yes."),
    ]
    got = {r.conv_id: tuple(r)[1:-1] for r in cr.summarise_repairs(edits).collect()}
    assert got == {
        1: (0, 0, 0, 0, 1, 3, "KIKK"), None: (0, 2, 0, 0, 1, 8, "DD"), 2: (0, 1, 0, 0, 0, 4, "D"),
        3: (2, 0, 0, 1, 0, 3, "KK"), 4: (0, 0, 1, 0, 1, 4, "KDK"),
    }
    assert cr.summarise_repairs(cr.repair_conversations(turns.limit(0))).collect() == []
