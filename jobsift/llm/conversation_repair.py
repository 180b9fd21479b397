"""Repair conversations whose turns don't follow the role grammar.

A well-formed conversation is empty, or an optional system turn followed by one
or more exchanges of a user and an assistant turn.  Each turn is kept, given
another role or deleted, and empty turns are inserted where one is missing; the
cheapest sequence of edits wins, the alphabetically least of equal ones.

The parser is a generalised LR parser: it follows all edits at once on a
graph-structured stack.  What can follow depends only on the stack's top, so
stacks with equal tops merge into the one of least (cost, edits), and at most
four remain after each turn.

A conversation can be longer than a task should read.  Turns are dealt by their
order, and each run of a conversation in one batch is parsed from every top it
may start with.  The runs' best edits are then chained, which needs no texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from jobsift.session import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

# Stack tops: nothing yet, a system turn, a user turn, a whole exchange.
EMPTY, SYSTEM, USER, EXCHANGE = range(4)
# The top after shifting a role, by its initial.
SHIFT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): EXCHANGE, (EXCHANGE, "u"): USER}
# The role that a changed or inserted turn gets on each top.
WANTED = {EMPTY: "user", SYSTEM: "user", USER: "assistant", EXCHANGE: "user"}
ACCEPTED = (EMPTY, EXCHANGE)

Stacks = dict[int, tuple[int, str]]


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` with ``fault``: the first of ``blank`` (no text but white space),
    ``duplicate`` (role and text seen earlier in the conversation) and
    ``truncated`` (doesn't end in a full stop, exclamation or question mark),
    or NULL.  NULL text is blank."""
    seen = Window.partitionBy("conv_id", "role", F.sha2(F.col("text"), 256)).orderBy(F.asc_nulls_first("turn"))
    text = F.col("text")
    fault = (
        F.when(~F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False)), "blank")
        .when(F.row_number().over(seen) > 1, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return turns.select("conv_id", "turn", "role", "text", fault.alias("fault"))


@cache
def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(top before, top after, cost, edit) for a turn."""
    moves = [(top, top, COSTS[DELETE], DELETE) for top in WANTED]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault else 0
        moves += [(top, after, COSTS[KEEP] + extra, KEEP) for (top, role), after in SHIFT.items() if role == initial]
        moves += [(top, SHIFT[top, role[0]], COSTS[REROLE] + extra, REROLE) for top, role in WANTED.items()]
    return moves


def _with_inserts(stacks: Stacks) -> Stacks:
    """The best stacks once any missing turns are inserted."""
    changed = True
    while changed:
        changed = False
        for top, (cost, edits) in list(stacks.items()):
            after = SHIFT[top, WANTED[top][0]]
            new = (cost + COSTS[INSERT], edits + INSERT)
            if after not in stacks or new < stacks[after]:
                stacks[after], changed = new, True
    return stacks


def parse(turns: Iterable[tuple[str, str | None]], top: int = EMPTY) -> Stacks:
    """Least (cost, edits) for each top that ``turns`` (role initial, fault) can
    lead to from ``top``."""
    stacks = _with_inserts({top: (0, "")})
    for initial, fault in turns:
        after: Stacks = {}
        for before, to, cost, edit in _moves(initial, fault):
            if before in stacks:
                new = (stacks[before][0] + cost, stacks[before][1] + edit)
                if to not in after or new < after[to]:
                    after[to] = new
        stacks = _with_inserts(after)
    return stacks


def _best(stacks: Stacks) -> str:
    return min(stacks[top] for top in ACCEPTED if top in stacks)[1]


def _runs(ids: list) -> Iterator[tuple[int, int]]:
    first = 0
    for i in range(1, len(ids) + 1):
        if i == len(ids) or ids[i] != ids[first]:
            yield first, i
            first = i


_PATH = pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])


def _parse_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of a conversation's turns within a batch.  ``edits`` is set
    where the run is the whole conversation, else ``paths``."""
    part, run = TaskContext.get().partitionId(), 0
    for batch in batches:
        if not len(batch):
            continue
        ids, faults = batch.column(0).to_pylist(), batch.column(4).to_pylist()
        kinds = [((role or "")[:1], fault) for role, fault in zip(batch.column(2).to_pylist(), faults, strict=True)]
        runs, edits, paths = list(_runs(ids)), [], []
        for a, b in runs:
            whole = a > 0 and b < len(ids)  # others may go on in the next or previous batch
            parsed = {top: parse(kinds[a:b], top) for top in ([EMPTY] if whole else WANTED)}
            edits.append(_best(parsed[EMPTY]) if whole else None)
            rows = [(before, after, *best) for before, stacks in parsed.items() for after, best in stacks.items()]
            paths.append([] if whole else [dict(zip(_PATH.names, row, strict=True)) for row in rows])
        turns = pa.StructArray.from_arrays([batch.column(i) for i in range(1, 5)], ["turn", "role", "text", "fault"])
        offsets = pa.array([0] + [b for _, b in runs], pa.int32())
        columns = {
            "conv_id": batch.column(0).take(pa.array([a for a, _ in runs])),
            "part": pa.array([part] * len(runs), pa.int32()),
            "run": pa.array(range(run, run + len(runs)), pa.int64()),
            "turns": pa.ListArray.from_arrays(offsets, turns),
            "edits": pa.array(edits, pa.string()),
            "paths": pa.array(paths, pa.list_(_PATH)),
        }
        run += len(runs)
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """Rows of batches sorted by ``conv_id``, and whether each starts a new one."""
    last = None
    for batch in batches:
        for row in batch.to_pylist():
            yield last is None or last[0] != row["conv_id"], row
            last = (row["conv_id"],)


def _chain_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``part, run, top, edits`` of the runs of each conversation, which come in
    order; ``top`` is the stack's top before the run."""

    def chosen(stacks: dict, runs: list[tuple[int, int]]) -> pa.RecordBatch:
        _, _, steps = min((cost, "".join(e for _, e in steps), steps) for top, (cost, steps) in stacks.items() if top in ACCEPTED)
        values = [[r[0] for r in runs], [r[1] for r in runs], [top for top, _ in steps], [edits for _, edits in steps]]
        kinds = [pa.int32(), pa.int64(), pa.int32(), pa.string()]
        arrays = [pa.array(v, kind) for v, kind in zip(values, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, ["part", "run", "top", "edits"])

    def rank(stack: tuple[int, list[tuple[int, str]]]) -> tuple[int, str]:
        return stack[0], "".join(edits for _, edits in stack[1])

    stacks: dict[int, tuple[int, list[tuple[int, str]]]] = {}
    runs: list[tuple[int, int]] = []
    for new, row in _grouped(batches):
        if new:
            if runs:
                yield chosen(stacks, runs)
            stacks, runs = {EMPTY: (0, [])}, []
        after: dict[int, tuple[int, list[tuple[int, str]]]] = {}
        for path in row["paths"]:
            if path["before"] in stacks:
                cost, steps = stacks[path["before"]]
                longer = (cost + path["cost"], [*steps, (path["before"], path["edits"])])
                if path["after"] not in after or rank(longer) < rank(after[path["after"]]):
                    after[path["after"]] = longer
        stacks = after
        runs.append((row["part"], row["run"]))
    if runs:
        yield chosen(stacks, runs)


_EDIT = "part int, run bigint, at bigint, turn {turn}, role string, text string, fault string, edit string, new_role string"


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit of each run."""
    for batch in batches:
        flat, first = batch.column(4).flatten(), 0
        initials = [(role or "")[:1] for role in flat.field(1).to_pylist()]
        row, at, own, made, roles = [], [], [], [], []
        for i, (top, edits, n) in enumerate(zip(*(batch.column(c).to_pylist() for c in (3, 5)), batch.column(4).value_lengths().to_pylist(), strict=True)):
            turn = first
            for place, edit in enumerate(edits):
                row.append(i)
                at.append(place)
                made.append(edit)
                own.append(None if edit == INSERT else turn)
                roles.append(WANTED[top] if edit in (REROLE, INSERT) else None)
                if edit != DELETE:
                    top = SHIFT[top, initials[turn] if edit == KEEP else WANTED[top][0]]
                turn += edit != INSERT
            first += n
        row, own = pa.array(row, pa.int64()), pa.array(own, pa.int64())
        turns = [flat.field(k).take(own) for k in range(4)]
        made = pa.array(made, pa.string())
        new_role = pc.if_else(pc.equal(made, KEEP), turns[1], pa.array(roles, pa.string()))
        ids = [batch.column(k).take(row) for k in range(3)]
        names = ["conv_id", "part", "run", "at", "turn", "role", "text", "fault", "edit", "new_role"]
        yield pa.RecordBatch.from_arrays([*ids, pa.array(at, pa.int64()), *turns, made, new_role], names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edits that make every conversation of ``turns`` well-formed.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out.
    Roles are told by their first character.  Turns are read in the order of
    ``turn``, NULL first, then of role and text; a NULL ``conv_id`` is a
    conversation of its own.

    Returns one row per edit: ``conv_id``; ``part, run, at``, which order the
    edits of a conversation; ``turn, role, text, fault`` of the turn as it was,
    NULL for inserted ones; ``edit``; and ``new_role``, NULL for deleted turns.
    """
    marked = materialize(with_faults(turns), "marked-turns")
    order = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "text")]
    dealt = marked.repartitionByRange(*order).sortWithinPartitions(*order)
    kind = {f.name: f.dataType.simpleString() for f in marked.schema}
    turn = f"struct<turn: {kind['turn']}, role: string, text: string, fault: string>"
    schema = (
        f"conv_id {kind['conv_id']}, part int, run bigint, turns array<{turn}>, edits string, "
        "paths array<struct<before: int, after: int, cost: bigint, edits: string>>"
    )
    runs = materialize(dealt.mapInArrow(_parse_runs, schema), "conversation-runs")
    # Conversations cut by the end of a batch or task.
    cut = runs.filter("edits IS NULL")
    by_order = cut.select("conv_id", "part", "run", "paths").repartition("conv_id").sortWithinPartitions("conv_id", "part", "run")
    chained = by_order.mapInArrow(_chain_runs, "part int, run bigint, top int, edits string")
    columns = ["conv_id", "part", "run", "top", "turns", "edits"]
    whole = runs.filter("edits IS NOT NULL").withColumn("top", F.lit(EMPTY)).select(columns)
    edited = whole.unionByName(cut.drop("edits").join(chained, ["part", "run"]).select(columns))
    return edited.mapInArrow(_apply_edits, f"conv_id {kind['conv_id']}, " + _EDIT.format(turn=kind["turn"]))


_SUMMARY = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired_sha256 string"
)


class _Summary:
    """Running figures of one conversation whose edits come in order."""

    def __init__(self, conv_id):
        self.conv_id, self.faults, self.audit = conv_id, Counter(), []
        self.lowest = self.last_turn = self.last_initial = None
        self.turns = self.illegal = self.cost = 0
        self.hash, self.empty = hashlib.sha256(), True

    def add(self, edit: str, turn, role: str | None, text: str | None, fault: str | None, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if edit != INSERT:
            self.faults[fault] += 1
            if turn is not None and turn != self.last_turn:
                self.lowest = turn if self.lowest is None else self.lowest
                self.last_turn, self.turns = turn, self.turns + 1
            initial = (role or "")[:1]
            self.illegal += self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au")
            self.last_initial = initial
        if edit != DELETE:
            self.hash.update(f"{'' if self.empty else chr(10)}{new_role}:{text or ''}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last_turn - self.lowest + 1 - self.turns if self.turns else 0
        faults = [self.faults[f] for f in ("blank", "duplicate", "truncated")]
        return self.conv_id, gaps, *faults, self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of the result of :func:`repair_conversations`.

    ``gaps`` (whole turn numbers missing between the least and the greatest),
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours
    whose roles can't follow each other), ``cost`` and ``audit`` (the edits'
    letters) of the repair, and ``repaired_sha256`` of the repaired turns,
    written as ``role:text`` and joined by line breaks.
    """
    names = ["conv_id", *(c.split()[0] for c in _SUMMARY.split(", "))]
    id_kind = edits.schema["conv_id"].dataType
    kinds = to_arrow_schema(StructType([StructField("conv_id", id_kind), *StructType.fromDDL(_SUMMARY).fields]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, []
        for new, row in _grouped(batches):
            if new:
                done += [held.row()] if held else []
                held = _Summary(row["conv_id"])
                if len(done) == 1000:
                    yield _rows(done, kinds)
                    done = []
            held.add(*(row[c] for c in ("edit", "turn", "role", "text", "fault", "new_role")))
        if held:
            yield _rows([*done, held.row()], kinds)

    order = ["conv_id", "part", "run", "at"]
    return edits.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(each, f"conv_id {id_kind.simpleString()}, {_SUMMARY}").select(names)


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
