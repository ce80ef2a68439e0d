"""Align the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where both have a token's end, a group
closes; tokens whose bytes overlap are linked.  How often two token ids are
linked in the whole corpus tells which tokens stand for each other.

The counts are kept as plain vectors without keys: a minimal perfect hash gives
each distinct pair of ids its own place, each task counts into its own vector,
and the vectors are added up in a tree.  A stored key per place tells pairs that
the hash was not built for.  The documents are then aligned again, from their
stored ids, to look up the counts of their links.  The hash holds a bounded
number of pairs, the most widespread ones; the others are counted and looked up
by joins.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from careerlake.llm.tables import materialise
from careerlake.session import load

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pairs that the hash holds at most: 16 bytes each in every task.
MOST_PAIRS = 2_000_000
#: Places of a vector that are added up at a time, and vectors that one task adds up.
SEGMENT, FAN = 1 << 16, 32
#: Documents that are aligned at a time, and distinct pairs held before they are passed on.
ROWS, HELD = 500, 1 << 20


def vocabularies(byte_level: str | None = None, pieces: str | None = None) -> tuple[str, bytes]:
    """Contents of both vocabulary files; by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names."""
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        first = f.read()
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return first, f.read()


class Tokenizers:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        # The byte-level alphabet writes bytes that aren't printable as characters from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        byte = {chr(b if b in shown else next(others)): b for b in range(256)}
        described = json.loads(byte_level)
        special = {t["content"] for t in described["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
        # Without special tokens, their strings are plain text.
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=pieces)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i in range(self.second.vocab_size()) for p in [self.second.id_to_piece(i)]]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids in both vocabularies; none where the tokens don't spell out a space and the text."""
        for text, second in zip(texts, self.second.encode([t or "" for t in texts], num_threads=1)):
            spelt = f" {text}".encode() if text else b""
            first = self.first.encode_ordinary(f" {text}") if text else []
            same = b"".join([self.first_bytes[i] for i in first]) == spelt == b"".join([self.second_bytes[i] for i in second])
            yield (first, second) if text and same else ([], [])


@lru_cache(maxsize=1)
def _tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


class Alignment:
    """Links and groups of several documents' tokens, given all their ids in a row and where each document's end."""

    def __init__(self, first: np.ndarray, second: np.ndarray, first_ends: np.ndarray, second_ends: np.ndarray, sizes: tuple[np.ndarray, np.ndarray]):
        self.first, self.second = first, second
        self.at_first, self.at_second = np.cumsum(sizes[0][first]), np.cumsum(sizes[1][second])
        length = int(self.at_first[-1]) if len(first) else 0
        ends_first, ends_second = np.zeros(length + 1, bool), np.zeros(length + 1, bool)
        ends_first[self.at_first] = True
        ends_second[self.at_second] = True
        self.closes = ends_first & ends_second
        # Between two neighbouring ends lies the overlap of exactly one pair.
        ends = np.flatnonzero(ends_first | ends_second)
        self.link_first = first[(np.cumsum(ends_first) - ends_first)[ends]].astype(np.int64)
        self.link_second = second[(np.cumsum(ends_second) - ends_second)[ends]].astype(np.int64)
        self.first_ends, self.second_ends = first_ends, second_ends
        self.doc_ends = np.concatenate(([0], self.at_first))[first_ends]
        self.link_ends = np.searchsorted(ends, self.doc_ends, "right")
        self.groups = np.diff(np.cumsum(self.closes)[self.doc_ends], prepend=0)

    def pairs(self, base: int) -> np.ndarray:
        """Both ids of each link as one number."""
        return self.link_first * base + self.link_second

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sums of values of the links."""
        return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[self.link_ends], prepend=0)

    def written(self, names: tuple[list[str], list[str]]) -> list[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``; ``names`` has each id followed by either sign that can follow it."""
        number = np.cumsum(self.closes) - self.closes
        group_first, group_second = number[self.at_first], number[self.at_second]
        order = np.empty(len(self.first) + len(self.second), np.int64)
        order[np.arange(len(self.first)) + np.searchsorted(group_second, group_first)] = 2 * self.first.astype(np.int64) + self.closes[self.at_first]
        order[np.arange(len(self.second)) + np.searchsorted(group_first, group_second, "right")] = \
            len(names[0]) + 2 * self.second.astype(np.int64) + self.closes[self.at_second]
        both = names[0] + names[1]
        written, start = [], 0
        for end in (self.first_ends + self.second_ends).tolist():
            written.append("".join([both[i] for i in order[start:end].tolist()])[:-1])
            start = end
        return written


class PerfectHash:
    """Gives each of ``keys`` its own place from 0 on, without gaps, in about three bits a key.

    On each level the keys that are alone in their slot stay; the others go on to the next.
    """

    def __init__(self, keys: np.ndarray):
        self.levels = []
        placed = 0
        while len(keys):
            words = len(keys) // 48 + 1
            slot = self._slot(keys, len(self.levels), words)
            alone = np.bincount(slot, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            held = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, placed + np.cumsum(held) - held))
            placed += int(held.sum())
            keys = keys[~alone[slot]]

    @staticmethod
    def _slot(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        mixed = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(factor)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(64 * words)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' places; some place or other, or -1, for keys that the hash was not built for."""
        places, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            slot = self._slot(keys[open_], level, len(bits))
            word, bit = bits[slot >> 6], np.uint64(1) << (slot & 63).astype(np.uint64)
            here = (word & bit) != 0
            places[open_[here]] = before[slot[here] >> 6] + np.bitwise_count(word[here] & (bit[here] - np.uint64(1)))
            open_ = open_[~here]
        return places


def _ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a column of binaries, and where each row's end."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(column.buffers()[2] or b"", "<u4")[offsets[0] // 4:offsets[-1] // 4], (offsets[1:] - offsets[0]) // 4


class _Corpus:
    """Documents with their stored ids, and what is needed to align them again."""

    def __init__(self, docs: DataFrame, byte_level: str | None, pieces: str | None):
        spark = docs.sparkSession
        files = vocabularies(byte_level, pieces)
        shared = spark.sparkContext.broadcast(files)
        tokenizers = Tokenizers(*files)
        sizes = tuple(np.array([len(token) for token in tokens]) for tokens in (tokenizers.first_bytes, tokenizers.second_bytes))
        self.sizes, self.base = sizes, len(sizes[1])

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            both = _tokenizers(*shared.value)
            for batch in batches:
                for at in range(0, len(batch), ROWS):
                    part = batch.slice(at, ROWS)
                    ids = [[np.array(i, "<u4").tobytes() for i in pair] for pair in both.encode(part.column("text").to_pylist())]
                    yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), *(pa.array(side, pa.binary()) for side in zip(*ids))],
                                                     ["row", "doc_id", "first", "second"])

        numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
        self.stored = materialise(numbered.mapInArrow(encode, "row long, doc_id long, first binary, second binary"), "tokens", "zstd")

    def map(self, work: Callable[[Iterator[tuple[pa.RecordBatch, Alignment]]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        """Align the documents again, ``ROWS`` at a time, and hand them to ``work``."""
        sizes = self.sizes

        def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
            for batch in batches:
                for at in range(0, len(batch), ROWS):
                    part = batch.slice(at, ROWS)
                    (first, first_ends), (second, second_ends) = _ids(part.column("first")), _ids(part.column("second"))
                    yield part, Alignment(first, second, first_ends, second_ends, sizes)

        return self.stored.mapInArrow(lambda batches: work(aligned(batches)), schema)


def _widespread_pairs(corpus: _Corpus, most: int) -> np.ndarray:
    """Distinct linked pairs; if there are more than ``most``, those that the most tasks met."""
    base = corpus.base

    def distinct(docs: Iterator[tuple[pa.RecordBatch, Alignment]]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for _, alignment in docs:
            held.append(np.unique(alignment.pairs(base)))
            if sum(map(len, held)) > HELD:
                held = [np.unique(np.concatenate(held))]
                if len(held[0]) > HELD // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(held.pop())], ["pair"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(held)))], ["pair"])

    pairs = materialise(corpus.map(distinct, "pair long").groupBy("pair").agg(F.count("*").alias("met")), "token-pairs")
    total, least = 0, 1
    for met, n in sorted(((r.met, r.n) for r in pairs.groupBy("met").agg(F.count("*").alias("n")).collect()), reverse=True):
        total += n
        if total > most:
            least = met + 1
            break
    return np.sort(pairs.filter(F.col("met") >= least).select("pair").toPandas()["pair"].to_numpy(np.int64))


def _add_up(vectors: DataFrame, places: int) -> np.ndarray:
    """Sum of the tasks' vectors, which come in segments."""
    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), np.int64) for v in group.column("counts"))
        return pa.table({"segment": group.column("segment")[:1], "part": pa.array([group.column("part")[0].as_py() // FAN]), "counts": pa.array([total.tobytes()])})

    parts = (vectors.agg(F.max("part")).first()[0] or 0) + 1
    while True:
        vectors = vectors.groupBy("segment", F.expr(f"part div {FAN}")).applyInArrow(add, "segment long, part long, counts binary")
        parts = -(-parts // FAN)
        if parts == 1:
            break
    counts = np.zeros(places, np.int64)
    for r in vectors.toLocalIterator():
        counts[r.segment * SEGMENT:(r.segment + 1) * SEGMENT] = np.frombuffer(r.counts, np.int64)
    return counts


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """Align the tokens of ``docs`` (``doc_id, text``) in two vocabularies: a byte-level one and one of word pieces.

    Returns for each row ``doc_id``, the numbers of its tokens (``n_a, n_b``),
    ``n_groups`` and ``n_links``; ``n_best``, its links that are as frequent in
    the corpus as any of their second token; ``count_sum``, how often the pairs
    of all its links are linked in the corpus; and ``groups``, the ids as
    ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a vocabulary can't spell out exactly,
    have no tokens.  Repeated rows count as often as they come; further columns
    are ignored.  Up to ``most_pairs`` distinct pairs are counted in vectors,
    any others by joins.
    """
    spark = docs.sparkSession
    corpus = _Corpus(docs, byte_level, pieces)
    base = corpus.base
    keys = _widespread_pairs(corpus, most_pairs)
    places = PerfectHash(keys)
    by_place = np.empty_like(keys)
    by_place[places(keys)] = keys
    hashed = spark.sparkContext.broadcast((places, by_place))

    def look_up(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of pairs, and whether they are the pairs' own."""
        places, keys = hashed.value
        if not len(keys):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        found = places(pairs)
        return found, keys[found] == pairs

    def count(docs: Iterator[tuple[pa.RecordBatch, Alignment]]) -> Iterator[pa.RecordBatch]:
        counts, part = np.zeros(len(hashed.value[1]), np.int64), TaskContext.get().partitionId()
        for batch, alignment in docs:
            pairs = alignment.pairs(base)
            place, known = look_up(pairs)
            counts += np.bincount(place[known], minlength=len(counts))
            if not known.all():
                rows = np.repeat(batch.column("row").to_numpy(), np.diff(alignment.link_ends, prepend=0))[~known]
                yield pa.RecordBatch.from_pydict({"segment": pa.nulls(len(rows), pa.int64()), "part": pa.nulls(len(rows), pa.int64()),
                                                  "counts": pa.nulls(len(rows), pa.binary()), "row": rows, "pair": pairs[~known]})
        for at in range(0, len(counts), SEGMENT):
            yield pa.RecordBatch.from_pydict({"segment": [at // SEGMENT], "part": [part], "counts": [counts[at:at + SEGMENT].tobytes()],
                                              "row": pa.nulls(1, pa.int64()), "pair": pa.nulls(1, pa.int64())})

    counted = materialise(corpus.map(count, "segment long, part long, counts binary, row long, pair long"), "token-counts", "zstd")
    counts = _add_up(counted.filter("segment is not null").select("segment", "part", "counts"), len(keys))
    most = np.zeros(base, np.int64)
    np.maximum.at(most, by_place % base, counts)

    others = counted.filter("pair is not null").select("row", "pair")
    other_counts = others.groupBy("pair").agg(F.count("*").alias("links"))
    for r in other_counts.groupBy((F.col("pair") % base).alias("second")).agg(F.max("links").alias("links")).collect():
        most[r.second] = max(most[r.second], r.links)
    shared = spark.sparkContext.broadcast((counts, most))

    def describe(docs: Iterator[tuple[pa.RecordBatch, Alignment]]) -> Iterator[pa.RecordBatch]:
        counts, most = shared.value
        names = tuple([f"{i}{sign}" for i in range(len(size)) for sign in signs] for size, signs in zip(sizes, (",|", ",;")))
        for batch, alignment in docs:
            place, known = look_up(alignment.pairs(base))
            links = np.zeros(len(place), np.int64)
            links[known] = counts[place[known]]
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("doc_id"), *(pa.array(np.diff(ends, prepend=0)) for ends in (alignment.first_ends, alignment.second_ends)),
                pa.array(alignment.groups), pa.array(np.diff(alignment.link_ends, prepend=0)),
                pa.array(alignment.per_document(known & (links == most[alignment.link_second]))), pa.array(alignment.per_document(links)),
                pa.array(alignment.written(names))], ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    sizes = corpus.sizes
    found = corpus.map(describe, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
    if others.isEmpty():
        return found.drop("row")
    highest = spark.createDataFrame([(i, int(n)) for i, n in enumerate(most)], "second long, highest long")
    rest = others.groupBy("row", "pair").agg(F.count("*").alias("n")).join(other_counts, "pair").join(F.broadcast(highest), F.col("pair") % base == F.col("second")) \
        .groupBy("row").agg(F.sum(F.col("n") * F.col("links")).alias("more"), F.sum(F.when(F.col("links") == F.col("highest"), F.col("n")).otherwise(0)).alias("more_best"))
    return found.join(rest, "row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0))) \
        .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0))).drop("row", "more", "more_best")


def run_align_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aligned tokens of all documents, with a checksum of the groups."""
    aligned = align_tokens(load(spark, base_dir, "documents"))
    return aligned.withColumn("groups_sha256", F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))).drop("groups")
