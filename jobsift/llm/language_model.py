"""Language-model scores of documents by partial matching (PPM).

The model predicts a text byte by byte from the bytes before.  Training counts
fill a trie of byte contexts of up to ``ORDER`` bytes.  A byte that has followed
the whole context is predicted from its count; otherwise the model escapes to
the context without its oldest byte, with a chance that grows with the number of
different bytes seen (method D), and leaves out the bytes that the longer
context would have predicted.  Below the empty context all bytes are equal.

A byte and its full context are one *gram* of whole bytes, so a text's score is
a sum over its grams.  The trie is a table that grows with the training texts.
Tasks hold a table of fixed size with the chances of frequent grams, one for
each slot; the others are joined with the trie, each different gram once.

Texts are read as their words, split at ASCII white space and with A-Z
lower-cased, a blank after each, and an end mark.  Beside the model's score
every text gets that of an add-one word unigram model over the same tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.words import NOT_SPACE, Words, split_words, text_slices
from jobsift.session import materialize
from jobsift.sources.tables import read_table

# Bytes of context.
ORDER = 5
# The slots for frequent grams, as a power of two, and the number of frequent words.
SLOT_BITS = 22
FREQUENT_WORDS = 1 << 19

_GRAM_BITS = 8 * (ORDER + 1)
_HALF = _GRAM_BITS // 2
_FACTOR = 0x9E3779B97F4B  # odd, so that different grams stay different
_END = 10  # a line break, which no word holds
_END_KEY = 0  # no word has this hash


@dataclass
class LanguageModel:
    words: DataFrame  # key (hash), n: all training words
    tokens: int
    distinct: int
    frequent_from: int  # least count of a frequent word
    trie: DataFrame  # length, context, escape, chances: all contexts
    slots: Any  # broadcast: tags and chances of frequent grams
    frequent: Any  # broadcast: frequent words


def _stream(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes, each after ``ORDER`` end marks and closed by one, and the
    place of each text's closing mark."""
    counts = words.counts()
    letters = words.end - words.start
    ends = np.append(0, np.cumsum(letters + 1))
    length = np.diff(ends[words.first]) + ORDER + 1
    out = np.full(int(length.sum()), _END, np.uint8)
    begin = ends[:-1] + np.repeat(np.arange(1, len(counts) + 1) * ORDER + np.arange(len(counts)), counts)
    inner = np.arange(int(letters.sum())) - np.repeat(np.cumsum(letters) - letters, letters)
    out[np.repeat(begin, letters) + inner] = words.data[np.repeat(words.start, letters) + inner]
    out[begin + letters] = 32
    return out, np.cumsum(length) - 1


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte of the texts, and the end of each text's grams."""
    stream, last = _stream(words)
    own = stream.astype(np.uint64)
    grams = own.copy()
    for k in range(1, ORDER + 1):
        grams[k:] |= own[:-k] << np.uint64(8 * k)
    predicted = np.ones(len(stream), bool)  # all bytes but the marks before each text
    for k in range(ORDER):
        predicted[np.append(0, last[:-1] + 1)[: len(last)] + k] = False
    return grams[predicted], last + 1 - ORDER * np.arange(1, len(last) + 1)


def _dealt(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot and tag of each gram; together they tell it from all others."""
    mixed = (grams * np.uint64(_FACTOR)) & np.uint64((1 << _GRAM_BITS) - 1)
    mixed ^= mixed >> np.uint64(_HALF)
    tag = (mixed >> np.uint64(SLOT_BITS)).astype(np.uint32) + np.uint32(1)  # 0 marks an empty slot
    return (mixed & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64), tag


def _counted(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, sorted, and the sum of their counts."""
    if counts is None:
        values = np.sort(values)
    else:
        order = np.argsort(values, kind="stable")
        values, counts = values[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    if counts is None:
        return values[first], np.diff(np.append(first, len(values)))
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


class _Counter:
    """Counts of 64-bit values, merged whenever many parts have come together."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        self.merged = 0

    def add(self, values: np.ndarray) -> None:
        self.parts.append(_counted(values))
        if sum(len(p[0]) for p in self.parts) > 2 * self.merged + (1 << 21):
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        values, counts = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        self.parts = [_counted(values, counts)]
        self.merged = len(self.parts[0][0])
        return self.parts[0]


def _counts(texts: DataFrame) -> DataFrame:
    """Counts ``n`` by ``key`` of words (hashes) and, if ``gram``, of grams."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, tokens, n_texts = _Counter(), _Counter(), 0
        for batch in batches:
            n_texts += batch.num_rows
            for _, offsets, data in text_slices(batch.column(0)):
                words = split_words(offsets, data, NOT_SPACE)
                tokens.add(words.hash)
                grams.add(_grams(words)[0])
        yield pa.RecordBatch.from_pydict({"gram": [False], "key": [_END_KEY], "n": [n_texts]})
        for kind, held in ((False, tokens), (True, grams)):
            keys, n = held.merge()
            for at in range(0, len(keys), 100_000):
                own = keys[at : at + 100_000].view(np.int64)
                yield pa.RecordBatch.from_pydict({"gram": np.full(len(own), kind), "key": own, "n": n[at : at + 100_000]})

    counts = texts.select("text").mapInArrow(each, "gram boolean, key bigint, n bigint")
    return counts.groupBy("gram", "key").agg(F.sum("n").alias("n")).filter("n > 0")


def _last_bytes(gram: Column | str, length: Column) -> Column:
    """The last ``length`` bytes of a gram."""
    bits = F.call_function("shiftleft", F.lit(1).cast("bigint"), (length * 8).cast("int"))
    return F.col(gram).bitwiseAND(bits - 1) if isinstance(gram, str) else gram.bitwiseAND(bits - 1)


def _with_lengths(grams: DataFrame) -> DataFrame:
    """``grams`` (``gram`` and others) once for each ``length`` of context, from 0 to
    ``ORDER``, with the ``context`` and its next ``byte``."""
    every = grams.withColumn("length", F.explode(F.sequence(F.lit(0), F.lit(ORDER))))
    context = F.shiftright(_last_bytes("gram", F.col("length") + 1), 8)
    return every.withColumns({"context": context, "byte": F.col("gram").bitwiseAND(F.lit(255)).cast("int")})


def _build_trie(grams: DataFrame) -> DataFrame:
    """``length, context, escape, chances`` of every context that occurs: the log10
    weight of escaping, and the log10 chance of each byte seen next."""
    nexts = _with_lengths(grams).groupBy("length", "context", "byte").agg(F.sum("n").alias("n"))
    nodes = nexts.groupBy("length", "context").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("byte", "n"))).alias("counts")
    )
    nodes = materialize(nodes, "language-model-counts")
    # What the next shorter context gives to the bytes already predicted here.
    shorter = nodes.select((F.col("length") + 1).alias("length"), F.col("context").alias("short"), F.struct("total", "counts").alias("low"))
    short = _last_bytes("context", F.greatest(F.col("length") - 1, F.lit(0)))
    both = nodes.withColumn("short", short).join(shorter, ["length", "short"], "left")
    kinds = F.size("counts")
    given = F.aggregate(F.map_keys("counts"), F.lit(0.0), lambda sum_, b: sum_ + (F.col("low.counts")[b] - 0.5) / F.col("low.total"))
    left = F.greatest(1 - F.when(F.col("length") == 0, kinds / 256.0).otherwise(given), F.lit(1e-9))
    return both.select(
        "length",
        "context",
        F.log10(0.5 * kinds / F.col("total") / left).alias("escape"),
        F.transform_values("counts", lambda _, n: F.log10((n - 0.5) / F.col("total"))).alias("chances"),
    )


def _slots(trie: DataFrame, grams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Tags and log10 chances by slot; the most frequent gram of each gets it."""
    seen = trie.filter(F.col("length") == ORDER).select("context", F.explode("chances").alias("byte", "chance"))
    gram = F.call_function("shiftleft", F.col("context"), F.lit(8)).bitwiseOR(F.col("byte").cast("bigint"))
    rows = grams.join(seen.select(gram.alias("gram"), "chance"), "gram")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot, tag = _dealt(batch.column(0).to_numpy().view(np.uint64))
            columns = [pa.array(slot.astype(np.int32)), pa.array(tag.astype(np.int64)), *batch.columns[1:]]
            yield pa.RecordBatch.from_arrays(columns, ["slot", "tag", "n", "chance"])

    dealt = rows.select("gram", "n", "chance").mapInArrow(deal, "slot int, tag bigint, n bigint, chance double")
    best = F.max(F.struct("n", "tag", F.col("chance").cast("float").alias("chance"))).alias("best")
    held = dealt.groupBy("slot").agg(best).select("slot", "best.tag", "best.chance").toArrow()
    tags, chances = np.zeros(1 << SLOT_BITS, np.uint32), np.zeros(1 << SLOT_BITS, np.float32)
    slot = held.column("slot").to_numpy()
    tags[slot], chances[slot] = held.column("tag").to_numpy(), held.column("chance").to_numpy()
    return tags, chances


def train(texts: DataFrame) -> LanguageModel:
    """Learn from the ``text`` of every row; NULL counts as the empty text."""
    spark = texts.sparkSession
    counts = materialize(_counts(texts), "language-model-counts")
    grams = counts.filter("gram").select(F.col("key").alias("gram"), "n")
    trie = materialize(_build_trie(grams), "language-model-trie")

    words = counts.filter("NOT gram").select("key", "n")
    # Words by the order of magnitude of their count, most frequent first.
    level = F.floor(F.log2("n") * 8)
    sizes = words.groupBy(level.alias("level")).agg(
        F.count(F.lit(1)).alias("words"), F.min("n").alias("least"), F.sum("n").alias("tokens")
    )
    rows = sorted(sizes.collect(), key=lambda r: -r["level"])
    frequent_from, room = np.iinfo(np.int64).max, FREQUENT_WORDS
    for row in rows:
        room -= row["words"]
        if room < 0:
            break
        frequent_from = row["least"]
    frequent = words.filter(F.col("n") >= int(frequent_from)).toArrow()
    keys = frequent.column("key").to_numpy().view(np.uint64)
    order, n = np.argsort(keys), frequent.column("n").to_numpy()
    return LanguageModel(
        words=words,
        tokens=sum(r["tokens"] for r in rows),
        distinct=sum(r["words"] for r in rows),
        frequent_from=int(frequent_from),
        trie=trie,
        slots=spark.sparkContext.broadcast(_slots(trie, grams)),
        frequent=spark.sparkContext.broadcast((keys[order], np.log10(n[order] + 1.0))),
    )


def _lists(values: np.ndarray, text: np.ndarray, n: int) -> pa.Array:
    """The values (sorted by text) as one list for each of ``n`` texts."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), pa.array(values.view(np.int64)))


def _measure(column: pa.Array, slots: tuple, frequent_words: tuple) -> Iterator[list[pa.Array]]:
    """Per text: tokens, frequent tokens, their summed log10 counts, the score of the
    grams held in slots, and the other grams and words."""
    (tags, chances), (known, logs) = slots, frequent_words
    known, logs = np.append(known, np.uint64(2**64 - 1)), np.append(logs, 0.0)
    end = np.searchsorted(known, np.uint64(_END_KEY))
    end_known = known[end] == _END_KEY
    for _, offsets, data in text_slices(column):
        words = split_words(offsets, data, NOT_SPACE)
        n = len(offsets) - 1
        text = np.repeat(np.arange(n), words.counts())
        distinct, at = np.unique(words.hash, return_inverse=True)
        place = np.searchsorted(known, distinct)
        frequent = (known[place] == distinct)[at]
        grams, ends = _grams(words)
        slot, tag = _dealt(grams)
        held = tags[slot] == tag
        sums = np.append(0.0, np.cumsum(np.where(held, chances[slot], 0.0), dtype=float))
        missing = np.flatnonzero(~held)
        yield [
            pa.array(words.counts() + 1),
            pa.array(np.bincount(text[frequent], minlength=n) + end_known),
            pa.array(np.bincount(text[frequent], logs[place][at][frequent], n) + (logs[end] if end_known else 0.0)),
            pa.array(np.diff(np.append(0.0, sums[ends]))),
            _lists(grams[missing], np.searchsorted(ends, missing, "right"), n),
            _lists(words.hash[~frequent], text[~frequent], n),
        ]


def _judged(grams: DataFrame, trie: DataFrame) -> DataFrame:
    """``gram, chance`` (log10) of the distinct ``grams``."""
    steps = _with_lengths(grams)
    found = F.struct("length", F.element_at("chances", F.col("byte")).alias("chance"), "escape").alias("step")
    # There are at most 257 contexts of up to one byte, which all grams share.
    short = steps.filter("length < 2").join(F.broadcast(trie.filter("length < 2")), ["length", "context"])
    long = steps.filter("length >= 2").join(trie.filter("length >= 2"), ["length", "context"])
    met = short.select("gram", found).unionByName(long.select("gram", found)).groupBy("gram")
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(False).alias("done"))

    def take(state: Column, step: Column) -> Column:
        chance = F.coalesce(step["chance"], step["escape"])
        return F.when(state["done"], state).otherwise(F.struct((state["sum"] + chance).alias("sum"), step["chance"].isNotNull().alias("done")))

    longest_first = F.sort_array(F.collect_list("step"), asc=False)
    state = F.aggregate(longest_first, start, take)
    met = met.agg(state.alias("state"))
    even = F.lit(-float(np.log10(256)))
    chance = F.col("state.sum") + F.when(F.col("state.done"), 0.0).otherwise(even)
    return grams.join(met, "gram", "left").select("gram", F.coalesce(chance, even).alias("chance"))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the whole text of every row.

    Returns ``doc_id, n_tokens, n_known`` (tokens that occur in training)
    ``, base_score`` (unigram model) ``, score`` (this model); both are log10
    probabilities.  NULL and empty texts are a single end mark.  Repeated rows
    are scored each time; other columns are ignored.
    """
    names = ["doc_id", "n_tokens", "n_frequent", "logs", "score", "grams", "words"]
    slots, frequent = model.slots, model.frequent

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for columns in _measure(batch.column(1), slots.value, frequent.value):
                n = len(columns[0])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), *columns], names)
                row += n

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, n_frequent bigint, logs double, score double, grams array<bigint>, words array<bigint>"
    measured = docs.select("doc_id", "text").mapInArrow(each, schema)
    measured = materialize(measured.withColumn("row", F.monotonically_increasing_id()), "language-model-scores")

    others = measured.select("row", F.explode("grams").alias("gram")).groupBy("row", "gram").agg(F.count(F.lit(1)).alias("times"))
    judged = _judged(others.select("gram").distinct(), model.trie)
    spelling = others.join(judged, "gram").groupBy("row").agg(F.sum(F.col("times") * F.col("chance")).alias("spelling"))
    rare = model.words.filter(F.col("n") < model.frequent_from)
    tokens = measured.select("row", F.explode("words").alias("key")).join(rare, "key").groupBy("row")
    tokens = tokens.agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    space = float(np.log10(model.tokens + model.distinct + 1))
    return (
        measured.drop("grams", "words")
        .join(spelling, "row", "left")
        .join(tokens, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * space).alias("base_score"),
            (F.col("score") + F.coalesce("spelling", F.lit(0.0))).alias("score"),
        )
    )


def run_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = train(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
