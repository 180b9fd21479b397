"""Score texts for toxicity with two Kneser-Ney language models.

One model learns how toxic labelled texts spell their words, the other how
ordinary ones do: each predicts a word byte by byte from up to seven bytes
before, so inflected and compounded insults share evidence with their stems.
Both discount what they have seen and back off to shorter contexts.  Those count
continuations: in how many different longer contexts a byte was seen, not how
often.  The two models share the shortest contexts, so a rare expression gets
nearly the same probability from both and says little.

A word's evidence is the difference of its two log-likelihoods.  A text is
judged by the evidence of its words relative to its length, at several levels
of strength, through a logistic scale fitted on labelled texts that the
language models did not count.

What a task needs of the models are tables of hashed contexts, as large as the
bounded sample of labelled texts requires and no larger than ``2**MAX_CELL_BITS``
cells each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.words import LETTERS, Words, mix, split_words, text_slices
from jobsift.session import materialize
from jobsift.sources.tables import read_table

THRESHOLD = 0.3
# Labelled texts of each class to learn from; a larger set is sampled.
SAMPLE_TEXTS = 20_000
# Context lengths in bytes; those up to SHARED are shared by both classes.
ORDERS = (0, 1, 2, 3, 5, 7)
SHARED = 1
MAX_CELL_BITS = 20

_DISCOUNT = 0.75
_LEVELS = (1, 2, 3, 4, 5)
_FEATURES = 4 * len(_LEVELS) + 2
_CALIBRATION_SHARE = 5  # every fifth labelled text


def _spelled(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the chosen words, each between two spaces; per byte to predict,
    its place and its word's start."""
    sizes = words.end[chosen] - words.start[chosen] + 2
    first = np.cumsum(sizes) - sizes
    begin = np.repeat(first, sizes)
    place = np.arange(len(begin))
    inner = (place > begin) & (place < np.repeat(first + sizes - 1, sizes))
    data = np.full(len(begin), 32, np.uint8)
    source = place - begin - 1 + np.repeat(words.start[chosen], sizes)
    data[inner] = words.data[source[inner]]
    predicted = place > begin
    return data, place[predicted], begin[predicted]


def _grams(data: np.ndarray, place: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Each byte to predict with up to seven before it in its word, as one number."""
    out = data[place].astype(np.uint64)
    for k in range(1, ORDERS[-1] + 1):
        out |= np.where(place - k >= begin, data[np.maximum(place - k, 0)], 0).astype(np.uint64) << np.uint64(8 * k)
    return out


def _shorter(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & np.uint64(2 ** (8 * (order + 1)) - 1)


def _cells(grams: np.ndarray, bits: int) -> np.ndarray:
    return (mix(grams + np.uint64(1)) >> np.uint64(64 - bits)).astype(np.int64)


def _spelling_counts(texts: DataFrame) -> DataFrame:
    """``gram, toxic, ordinary``: in how many words of how many texts each byte
    follows the seven before; a word counts once per text."""

    def merged(parts: list[np.ndarray]) -> np.ndarray:
        keys, toxic, ordinary = np.concatenate(parts, axis=1)
        keys, at = np.unique(keys, return_inverse=True)
        return np.stack([keys, *(np.bincount(at, n, len(keys)).astype(np.int64) for n in (toxic, ordinary))])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [np.zeros((3, 0), np.int64)]
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for row, offsets, data in text_slices(batch.column(0)):
                words = split_words(offsets, data, LETTERS)
                text = np.repeat(np.arange(len(offsets) - 1), words.counts())
                order = np.lexsort((words.hash, text))
                new = np.append(True, np.diff(text[order]) + np.diff(words.hash[order]).astype(bool) > 0)[: len(order)]
                chosen = order[new]
                label = np.repeat(labels[row + text[chosen]], words.end[chosen] - words.start[chosen] + 1)
                keys, at = np.unique(_grams(*_spelled(words, chosen)).view(np.int64), return_inverse=True)
                toxic = np.bincount(at, label, len(keys)).astype(np.int64)
                seen.append(np.stack([keys, toxic, np.bincount(at, minlength=len(keys)) - toxic]))
                if sum(part.shape[1] for part in seen) > 1 << 21:
                    seen = [merged(seen)]
        table = pa.table(dict(zip(["gram", "toxic", "ordinary"], merged(seen), strict=True)))
        yield from table.to_batches(max_chunksize=100_000)

    counts = texts.select("text", "toxic").mapInArrow(each, "gram bigint, toxic bigint, ordinary bigint")
    return counts.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _continuations(longer: DataFrame, order: int, shared: bool, was_shared: bool) -> DataFrame:
    """Counts of a shorter context's grams: in how many different longer contexts
    each was seen.  At the start of a word nothing is longer, so the count stays."""
    short = F.col("gram").bitwiseAND(F.lit(2 ** (8 * (order + 1)) - 1))
    times = lambda c: F.sum(F.when(F.col("gram") == short, F.col(c)).otherwise((F.col(c) > 0).cast("bigint")))
    toxic, ordinary = times("toxic"), times("ordinary")
    if shared:
        toxic = ordinary = toxic if was_shared else toxic + ordinary
    return longer.groupBy(short.alias("short")).agg(toxic.alias("toxic"), ordinary.alias("ordinary")).withColumnRenamed("short", "gram")


def _tables(counts: DataFrame) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """Per class and order: the discounted share of each cell, and the weight
    that each context leaves to shorter ones.

    The driver gets the different grams of the sample, whose texts are bounded.
    """
    out: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]
    held = counts
    for slot in reversed(range(len(ORDERS))):
        order = ORDERS[slot]
        if order < ORDERS[-1]:
            held = _continuations(held, order, order <= SHARED, ORDERS[slot + 1] <= SHARED)
        held = materialize(held, "spelling-counts")
        table = held.toArrow()
        grams = table.column("gram").to_numpy().view(np.uint64)
        contexts, at = np.unique(grams >> np.uint64(8), return_inverse=True)
        bits = min(MAX_CELL_BITS, max(16, int(np.ceil(np.log2(4 * len(grams) + 1)))))
        for k, name in enumerate(("toxic", "ordinary")):
            n = table.column(name).to_numpy()
            total, follow = np.bincount(at, n, len(contexts)), np.bincount(at, n > 0, len(contexts))
            share, rest = np.zeros(1 << bits, np.float16), np.ones(1 << bits, np.float16)
            # Where contexts collide, the most frequent one stays.
            rising = np.argsort(n, kind="stable")
            value = np.maximum(n - _DISCOUNT, 0) / np.maximum(total[at], 1)
            share[_cells(grams[rising], bits)] = value[rising]
            known = np.argsort(total, kind="stable")
            known = known[total[known] > 0]
            rest[_cells(contexts[known], bits)] = _DISCOUNT * follow[known] / total[known]
            out[k].insert(0, (share, rest))
    return out


def _evidence(words: Words, chosen: np.ndarray, tables: list) -> np.ndarray:
    """Toxic minus ordinary log-likelihood of each chosen word."""
    grams = _grams(*_spelled(words, chosen))
    chance = [np.full(len(grams), 1 / 256), np.full(len(grams), 1 / 256)]
    for slot, order in enumerate(ORDERS):
        own = _shorter(grams, order)
        bits = len(tables[0][slot][0]).bit_length() - 1
        cell, context = _cells(own, bits), _cells(own >> np.uint64(8), bits)
        for k, levels in enumerate(tables):
            share, rest = levels[slot]
            chance[k] = np.clip(share[cell] + rest[context] * chance[k], 1e-12, 1.0)
    ends = np.cumsum(words.end[chosen] - words.start[chosen] + 1)
    sums = np.append(0, np.cumsum(np.log(chance[0] / chance[1])))
    return sums[ends] - sums[np.append(0, ends[:-1])] if len(chosen) else np.zeros(0)


def _features(column: pa.Array, tables: list) -> np.ndarray:
    """Evidence of each text's words relative to its length, one row per text."""
    out = [np.zeros((0, _FEATURES))]
    for _, offsets, data in text_slices(column):
        words = split_words(offsets, data, LETTERS)
        _, chosen, at = np.unique(words.hash, return_index=True, return_inverse=True)
        value = _evidence(words, chosen, tables)[at]
        n, n_words = len(offsets) - 1, np.maximum(words.counts(), 1)
        text = np.repeat(np.arange(n), words.counts())
        columns = []
        for level in _LEVELS:
            strong = value > level
            count = np.bincount(text[strong], minlength=n)
            total = np.bincount(text[strong], value[strong], n)
            columns += [np.log1p(count), count / n_words, total / n_words, total / np.sqrt(n_words)]
        strongest = np.zeros(n)
        np.maximum.at(strongest, text, value)
        columns += [np.bincount(text, value, n) / n_words, np.minimum(strongest, 20)]
        out.append(np.stack(columns, axis=1))
    return np.concatenate(out)


def _fit_scale(features: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression, the last one for the constant."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([(features - mean) / spread, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), 1e-4 * weight.sum() + 1e-3)

    def loss(w: np.ndarray) -> float:
        return weight @ (np.logaddexp(0, x @ w) - toxic * (x @ w)) + ridge @ w**2 / 2

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + ridge * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        # A whole step can overshoot, and further ones then lead away from the optimum.
        while np.abs(step).max() >= 1e-6 and not loss(w - step) <= loss(w):
            step /= 2
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return np.append(w[:-1] / spread, w[-1] - (w[:-1] * mean / spread).sum())


def _sample(labels: DataFrame) -> tuple[DataFrame, dict[int, float]]:
    """One label per document, at most about ``SAMPLE_TEXTS`` of each class, and
    how many labels each sampled one stands for."""
    labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    labels = labels.groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    stands_for = {c: max(1.0, n / SAMPLE_TEXTS) for c, n in sizes.items()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, 1 / stands_for.get(1, 1)).otherwise(1 / stands_for.get(0, 1))
    return labels.filter(draw < share), stands_for


def score_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a last column ``toxicity`` from 0 to 1.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for some of them; NULL
    labels are ignored and a document labelled both ways is toxic.  Only
    texts are looked at, never other columns.  NULL and empty texts get the
    score of a text without evidence.  Unless both classes have labels, every
    score is 0.
    """
    spark = docs.sparkSession
    docs = docs.drop("toxicity")
    sample, stands_for = _sample(labels)
    if len(stands_for) < 2:
        return docs.withColumn("toxicity", F.lit(0.0))
    # Bounded by SAMPLE_TEXTS, so small enough to send to every task.
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    calibrates: Column = F.pmod(F.xxhash64("doc_id", F.lit("scale")), F.lit(_CALIBRATION_SHARE)) == 0
    tables = spark.sparkContext.broadcast(_tables(_spelling_counts(known.filter(~calibrates))))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _features(batch.column(0), tables.value)
            values = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), _FEATURES).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([values, batch.column(1)], ["features", "toxic"])

    rows = known.filter(calibrates).select("text", "toxic").mapInArrow(measure, "features array<double>, toxic int")
    rows = rows.toArrow()
    toxic = rows.column("toxic").to_numpy()
    if not len(toxic):
        return docs.withColumn("toxicity", F.lit(0.0))
    features = rows.column("features").combine_chunks().flatten().to_numpy().reshape(-1, _FEATURES)
    scale = _fit_scale(features, toxic, np.where(toxic == 1, stands_for[1], stands_for[0]))
    names, at = docs.columns, docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logit = _features(batch.column(at), tables.value) @ scale[:-1] + scale[-1]
            scores = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*names, "toxicity"])

    return docs.mapInArrow(score, docs.withColumn("toxicity", F.lit(None).cast("double")).schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, whose labels are kept for judging the scores."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_texts(docs, labels).select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
