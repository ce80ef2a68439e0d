"""Pack documents into training sequences of fixed length, in order.

The documents' tokens form one stream, which is cut into windows of at most
``length`` tokens.  A window may end after a document, after a sentence at the
cost of ``SENTENCE_CUT`` tokens, or, within long sentences, elsewhere at the
cost of ``WORD_CUT`` tokens.  Dynamic programming picks the cuts for which
padding and these costs together are smallest.  As padding falls by one with
each token, the best start for a window is the smallest value in a sliding
range of earlier cuts, which a monotone queue yields in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlake.llm.tables import release_memory
from careerlake.llm.tokens import token_pieces, vocabulary, word_encoder
from careerlake.session import load

SENTENCE_CUT, WORD_CUT = 8, 64
#: Within a sentence, a cut is possible after so many tokens.
STEP = 64
#: Documents that are laid out at a time.
BLOCK = 1_000
END_OF_DOCUMENT = 2

_PIECES = "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long"


def choose_cuts(ends: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """Ends of the windows for a stream that starts at 0 and may be cut at ``ends`` (ascending) at ``costs``.

    Neighbouring ends are at most ``length`` apart; the last is the stream's end.
    """
    at, price = [0, *ends.tolist()], [0, *costs.tolist()]
    total, came = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (total + position, index), smallest first
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        least, came[j] = queue[0]
        total[j] = least + length - here + price[j]
        key = total[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = came[j]
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream may be cut, and the cost of each cut.  ``ends_sentence`` says so of each token id."""
    cost = np.zeros(len(ids) + 1, np.uint8)  # 0: no cut, else 1 more than its cost
    cost[1:][ends_sentence[ids]] = SENTENCE_CUT + 1
    cost[doc_ends] = 1
    known = np.flatnonzero(cost)
    starts = np.concatenate(([0], known))[: len(known)]
    steps = (known - starts - 1) // STEP
    cost[np.repeat(starts, steps) + STEP * (np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps) + 1)] = WORD_CUT + 1
    ends = np.flatnonzero(cost)
    return ends, cost[ends].astype(np.int64) - 1


class _Layout:
    """Lays out one partition's documents; keeps the last, unfinished window for the next block."""

    def __init__(self, ends_sentence: np.ndarray, length: int, first_sequence: int):
        self.ends_sentence, self.length, self.sequence = ends_sentence, length, first_sequence
        self.rest = (np.empty(0, np.uint32), np.empty(0, np.int64), pa.array([], pa.int64()), np.empty(0, np.int64), np.empty(0, np.int64))

    def add(self, ids: np.ndarray, doc_ends: np.ndarray, doc_ids: pa.Array, last: bool) -> pa.RecordBatch:
        """Lay out these documents after those that wait; all of them if they are the last."""
        sizes = np.diff(doc_ends, prepend=0)
        waiting, waiting_ends, waiting_ids, before, totals = self.rest
        ids, doc_ends = np.concatenate((waiting, ids)), np.concatenate((waiting_ends, doc_ends + len(waiting)))
        doc_ids = pa.concat_arrays([waiting_ids, doc_ids])
        before, totals = np.concatenate((before, np.zeros_like(sizes))), np.concatenate((totals, sizes))
        doc_starts = np.concatenate(([0], doc_ends[:-1]))[: len(doc_ends)]
        cuts = np.array(choose_cuts(*possible_cuts(ids, doc_ends, self.ends_sentence), self.length), np.int64)
        cuts = cuts if last else cuts[:-1]
        done = int(cuts[-1]) if len(cuts) else 0

        ends = np.union1d(cuts, doc_ends[doc_ends <= done])
        starts = np.concatenate(([0], ends[:-1]))[: len(ends)]
        owner, window = np.searchsorted(doc_ends, starts, "right"), np.searchsorted(cuts, starts, "right")
        out = pa.RecordBatch.from_arrays([
            doc_ids.take(pa.array(owner)), pa.array(starts - doc_starts[owner] + before[owner]),
            token_pieces(ids, ends),
            pa.array(totals[owner]), pa.array(window + self.sequence), pa.array(starts - np.concatenate(([0], cuts))[window]),
        ], ["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"])

        self.sequence += len(cuts)
        k = int(np.searchsorted(doc_ends, done, "right"))
        before = before[k:] + np.maximum(done - doc_starts[k:], 0)
        self.rest = ids[done:].copy(), doc_ends[k:] - done, doc_ids[k:], before, totals[k:]
        return out


def _pack(batches: Iterator[pa.RecordBatch], words: str, length: int, rows: int) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(words)
    layout = _Layout(encoder.ends_sentence, length, TaskContext.get().partitionId() << 33)
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            ids, ends = encoder.encode(part.column("text"))
            yield layout.add(np.insert(ids, ends, END_OF_DOCUMENT), ends + np.arange(1, len(ends) + 1), part.column("doc_id"), last=False)
        release_memory()
    yield layout.add(np.empty(0, np.uint32), np.empty(0, np.int64), pa.array([], pa.int64()), last=True)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 4096, block: int = BLOCK) -> DataFrame:
    """Cut ``docs`` (``doc_id, text``) into pieces and lay these out in sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Each document ends with
    token 2.  Null and empty texts are that token alone.  Repeated rows are
    documents of their own.  Documents keep their order within an input
    partition; each partition fills its own sequences, in memory that
    ``block`` bounds.  Further columns are ignored.

    ``tokenizer`` is a word-level vocabulary file, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    words = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _pack(batches, words.value, length, block), _PIECES)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the length and checksum of their tokens instead of the tokens."""
    return pieces.select("doc_id", "start", F.expr("octet_length(tokens) div 4").alias("length"), F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def run_pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return piece_digests(pack_documents(load(spark, base_dir, "documents").select("doc_id", "text")))
