"""Group documents that share most of their shingles.

Two documents are linked if the distinct word shingles they share are at least
``min_percent`` of those that either has; groups are the connected components.

1. One pass hashes every text's shingles once, keeps the least hash in each of
   ``BANDS * ROWS`` bins (one-permutation hashing) and fills empty bins from
   filled ones chosen by a hash of the bin (optimal densification).  Each band
   of bins puts the text into a bucket.  Linked texts share a bucket with a
   chance above 1 - 10**-6.
2. In each bucket only the edges from its least member to the others are
   candidates, a star instead of all pairs.  Each text's first candidate edge
   is verified on the full sets.
3. A star can miss a link between two members that don't resemble its centre.
   Members of buckets that are still in different components are therefore
   joined exactly, by the rarest of their shingles: two similar sets share one
   of them, and pages that only have a template in common don't.

Texts with equal shingle sets are one node throughout, so copies cost nothing
beyond the first pass however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import shingle_sets as ss
from jobsift.llm.words import mix
from jobsift.session import materialize
from jobsift.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS, ROWS = 40, 5

_BINS = BANDS * ROWS
_STEP = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(2**64 - 1)
# Bins that an empty bin tries in turn.
_TRIES = np.random.default_rng(7).integers(0, _BINS, (500, _BINS))


def _bands(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Bucket of each of ``n`` texts in each band, from its shingle hashes."""
    bins = np.full(n * _BINS, _EMPTY)
    place = ((hashes >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(bins, text * _BINS + place, mix(hashes))
    bins = bins.reshape(n, _BINS)
    filled = bins != _EMPTY
    row, column = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for tries in _TRIES:
        if not len(row):
            break
        source = tries[column]
        found = filled[row, source]
        bins[row[found], column[found]] = bins[row[found], source[found]]
        row, column = row[~found], column[~found]
    if len(row):  # very few filled bins: take the first
        bins[row, column] = bins[row, filled[row].argmax(axis=1)]
    bins = bins.reshape(n, BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS)).copy()
    for k in range(ROWS):
        key = key * _STEP + bins[:, :, k]
    return mix(key)


def _banded(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, node`` (hash of the set) ``, bands``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in ss.sets_of(batch.column(1), shingle_words):
                n = len(sets.sizes)
                bands = pa.array(_bands(sets.hashes, sets.text, n).view(np.int64).ravel())
                arrays = [
                    batch.column(0).slice(row, n),
                    pa.array(sets.sizes),
                    pa.array(sets.nodes),
                    pa.FixedSizeListArray.from_arrays(bands, BANDS).cast(pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "node", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles bigint, node bigint, bands array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(each, schema)


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``n_shingles`` counts distinct shingles; a text with fewer words than one
    has its whole sequence as its only shingle.  Texts without words, NULL
    included, are linked with nothing.  ``component_id`` is the least
    ``doc_id`` of the group, and ``kept`` marks it; repeated ids of a group
    are kept or not together.  A NULL id is never the least unless all are.
    """
    texts = materialize(_banded(docs, shingle_words), "banded-texts")
    members = texts.filter("n_shingles > 0").select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("last"))
    stars = members.join(buckets.filter("centre <> last").drop("last"), "bucket").distinct()
    groups = ss.group_nodes(docs, materialize(stars, "bucket-members"), shingle_words, min_percent)
    rows = ss.with_components(texts, groups)
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def run_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)
