"""Encode and decode texts with a SentencePiece BPE model, in numpy.

Encoding starts from single characters and repeatedly joins the neighbouring
pair whose piece has the best score, leftmost first.  Here all words of a
batch are encoded together: their symbols lie in one flat array, each round
finds every word's best pair with a segmented minimum, joins it in all words at
once and compacts the array, until no word has a pair left.  Words are
encoded once per task and then looked up.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
# Texts encoded together, and words a task remembers.
BATCH_CHARS = 4_000_000
CACHED_WORDS = 1 << 19

_BLANK = "▁"
_NONE = np.iinfo(np.int32).max
# Symbols from here on are characters that no piece holds.
_FOREIGN = 1 << 24
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = 1, 2, 3, 4, 5, 6

# Each undecodable byte becomes one replacement character.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """A BPE model with byte fallback and without text normalisation.

    Other kinds of model raise ValueError.
    """

    def __init__(self, serialized: bytes):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(serialized)
        rules, kinds = model.normalizer_spec, {p.type for p in model.pieces}
        if (
            model.trainer_spec.model_type != model.trainer_spec.BPE
            or _BYTE not in kinds
            or kinds & {_USER_DEFINED, _UNUSED}
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not (rules.add_dummy_prefix and rules.escape_whitespaces)
            or model.trainer_spec.treat_whitespace_as_suffix
        ):
            raise ValueError("only BPE models with byte fallback and an identity normaliser are supported")
        ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self.byte_ids = np.zeros(256, np.int32)
        self.surface: list[bytes] = []
        for i, p in enumerate(model.pieces):
            text = p.piece.replace(_BLANK, " ").encode()
            if p.type == _BYTE:
                text = bytes([int(p.piece[1:-1], 16)])
                self.byte_ids[text[0]] = i
            elif p.type != _NORMAL:
                text = model.trainer_spec.unk_surface.encode() if p.type == _UNKNOWN else b""
            self.surface.append(text)
        self.decimal = [str(i) for i in range(len(self.surface))]

        # Characters of pieces are symbols even where they aren't pieces.
        symbols = dict(ids)
        for c in sorted({c for piece in ids for c in piece} - ids.keys()):
            symbols[c] = len(self.surface) + len(symbols) - len(ids)
        self.pieces = len(self.surface)
        self.span = self.pieces + len(symbols) - len(ids)
        self.of_char = np.arange(0x110000) + _FOREIGN
        for c, symbol in symbols.items():
            if len(c) == 1:
                self.of_char[ord(c)] = symbol
        self.chars = np.zeros(self.span, np.int64)  # code points of single-character symbols
        self.chars[[s for c, s in symbols.items() if len(c) == 1]] = [ord(c) for c in symbols if len(c) == 1]

        ranks = {s: r for r, s in enumerate(sorted({model.pieces[i].score for i in ids.values()}, reverse=True))}
        pairs = sorted(
            (symbols[p[:k]] * self.span + symbols[p[k:]], ranks[model.pieces[i].score], i)
            for p, i in ids.items()
            for k in range(1, len(p))
            if p[:k] in symbols and p[k:] in symbols
        )
        keys, rank, joined = np.array(pairs, np.int64).reshape(-1, 3).T
        self.pair_keys = np.append(keys, np.iinfo(np.int64).max)
        self.pair_rank = np.append(rank, _NONE)
        self.pair_joined = np.append(joined, 0)
        # After most joins, pairs with the new symbol come later than the
        # remaining equal pairs, so these are joined in the same round.
        # For the other pieces only the leftmost pair is.
        best = np.full(self.span, _NONE)
        for side in (keys // self.span, keys % self.span):
            np.minimum.at(best, side, rank)
        self.one_by_one = np.zeros(self.span, bool)
        self.one_by_one[joined] = best[joined] <= rank

        # No piece spans the end of a word, so words can be encoded alone.
        # Long runs of blanks are cut where the longest blank piece ends.
        blanks = max((len(p) for p in ids if not p.strip(_BLANK)), default=1)
        if any(re.search(f"[^{_BLANK}]{_BLANK}|{_BLANK}{_BLANK}[^{_BLANK}]", p) for p in ids):
            self.word = re.compile(".+", re.DOTALL)
        else:
            self.word = re.compile(
                f"{_BLANK}{{{blanks}}}(?={_BLANK}{{{blanks + 1}}})|{_BLANK}*[^{_BLANK}]+|{_BLANK}+"
            )
        self.known: dict[str, int] = {}
        self.known_ids, self.known_first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, written with ``▁`` for blanks, in one array, and
        where each word's ids begin."""
        symbol = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done_symbols, done_words = [], []
        while len(symbol):
            key = np.where(
                (word[:-1] == word[1:]) & (symbol[:-1] < self.span) & (symbol[1:] < self.span),
                symbol[:-1] * self.span + symbol[1:],
                -1,
            )
            at = np.searchsorted(self.pair_keys, key)
            rank = np.append(np.where(self.pair_keys[at] == key, self.pair_rank[at], _NONE), _NONE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(rank, first)
            over = np.repeat(best == _NONE, sizes)
            done_symbols.append(symbol[over])
            done_words.append(word[over])
            chosen = np.flatnonzero((rank == np.repeat(best, sizes)) & ~over)
            joined = self.pair_joined[at[chosen]]
            # Of overlapping pairs (a a a) every other one, from the left.
            fresh = np.append(True, np.diff(chosen) > 1)[: len(chosen)]
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(chosen)), 0)) if len(chosen) else chosen
            take = (np.arange(len(chosen)) - run) % 2 == 0
            leftmost = np.append(True, word[chosen[1:]] != word[chosen[:-1]])[: len(chosen)]
            take &= leftmost | ~self.one_by_one[joined]
            chosen, joined = chosen[take], joined[take]
            symbol[chosen] = joined
            keep = ~over
            keep[chosen + 1] = False
            symbol, word = symbol[keep], word[keep]
        if not done_words:
            return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
        word, symbol = np.concatenate(done_words), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        return self._with_bytes(symbol[order], word[order], len(words))

    def _with_bytes(self, symbol: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters that aren't pieces as the ids of their UTF-8 bytes."""
        spelled = np.flatnonzero(symbol >= self.pieces)
        if len(spelled):
            points = symbol[spelled]
            points = np.where(points >= _FOREIGN, points - _FOREIGN, self.chars[np.minimum(points, self.span - 1)])
            text = points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
            sizes = np.ones(len(symbol), np.int64)
            sizes[spelled] = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
            raw = np.repeat(symbol >= self.pieces, sizes)
            symbol, word = np.repeat(symbol, sizes), np.repeat(word, sizes)
            symbol[raw] = self.byte_ids[np.frombuffer(text, np.uint8)]
        return symbol.astype(np.int32), np.searchsorted(word, np.arange(n_words + 1))

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin.

        An empty text has no ids.
        """
        split = [self.word.findall(_BLANK + t.replace(" ", _BLANK)) if t else [] for t in texts]
        words = [w for own in split for w in own]
        if len(self.known) > CACHED_WORDS:
            self.known, self.known_ids, self.known_first = {}, np.zeros(0, np.int32), np.zeros(1, np.int64)
        new = list(set(words) - self.known.keys())
        ids, first = self.encode_words(new)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.known_first = np.concatenate([self.known_first, first[1:] + len(self.known_ids)])
        self.known_ids = np.concatenate([self.known_ids, ids])
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sizes = self.known_first[at + 1] - self.known_first[at]
        ends = np.append(0, np.cumsum(sizes))
        places = np.repeat(self.known_first[at] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.known_ids[places], ends[np.append(0, np.cumsum([len(own) for own in split], dtype=np.int64))]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of a list of ids, without the blank put before it."""
        return b"".join([self.surface[i] for i in ids]).decode("utf-8", "each_byte").removeprefix(" ")


@lru_cache(maxsize=2)
def _load(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def _model(spark: SparkSession, model_file: str | None):
    """The model's bytes, sent to all tasks: they may not see the driver's files."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _encoded(column: pa.Array, model: PieceModel) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, ids, where each text's ids begin) for runs of texts."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(column):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + BATCH_CHARS, "right")))
        texts = [t or "" for t in column.slice(first, last - first).to_pylist()]
        yield first, last, *model.encode(texts)
        first = last


def encode_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` with a last column ``token_ids`` (array of int).

    NULL and empty texts have no ids.  An earlier ``token_ids`` is replaced.
    ``model_file`` defaults to the model in the folder ``TOKENIZER_DIR``.
    """
    docs = docs.drop("token_ids")
    names, at = docs.columns, docs.columns.index("text")
    held = _model(docs.sparkSession, model_file)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _load(held.value)
        for batch in batches:
            for first, last, ids, starts in _encoded(batch.column(at), model):
                tokens = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))
                columns = [c.slice(first, last - first) for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*columns, tokens], [*names, "token_ids"])

    schema = docs.withColumn("token_ids", F.lit(None).cast("array<int>")).schema
    return docs.mapInArrow(each, schema)


def decode_ids(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` with ``text`` decoded from ``token_ids``; NULL ids give NULL."""
    docs = docs.drop("text")
    names, at = docs.columns, docs.columns.index("token_ids")
    held = _model(docs.sparkSession, model_file)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _load(held.value)
        for batch in batches:
            texts = [None if ids is None else model.decode(ids) for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, "text"])

    return docs.mapInArrow(each, docs.withColumn("text", F.lit(None).cast("string")).schema)


def round_trip_digests(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids_sha256,
    decoded_sha256``, so that two runs can be compared without the ids."""
    held = _model(docs.sparkSession, model_file)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _load(held.value)
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        for batch in batches:
            for first, last, ids, starts in _encoded(batch.column(1), model):
                digests, decoded = [], []
                for a, b in zip(starts[:-1], starts[1:], strict=True):
                    own = ids[a:b].tolist()
                    listed = ",".join([model.decimal[i] for i in own])
                    digests.append(hashlib.sha256(listed.encode()).hexdigest())
                    decoded.append(hashlib.sha256(model.decode(own).encode()).hexdigest())
                columns = [batch.column(0).slice(first, last - first), pa.array(np.diff(starts))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(digests), pa.array(decoded)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(each, schema)


def run_tokenization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    return round_trip_digests(read_table(spark, data_dir, "documents"))
