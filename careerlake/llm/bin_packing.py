"""Pack documents into as few token sequences as possible, without cutting those that fit into one.

How full the sequences get depends only on how many pieces of each length there
are, a table that has at most as many rows as a sequence has tokens, however
large the corpus.  The layout is planned on that table: sequences that are
filled alike are planned together, and pieces of equal length take their places
in turn.

The plan starts with best fit: each length, longest first, goes where it leaves
the least room.  If that takes more sequences than the tokens need, bin
completion looks for better plans: it tries the fillings around the longest
piece left that no other filling dominates, and turns back once the room wasted
so far rules out a saving.  What a step leaves is again packed by best fit,
which may give a better plan early.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careerlake.llm.tables import batch_rows, materialise
from careerlake.llm.tokens import token_pieces, vocabulary, word_encoder
from careerlake.session import load

END_OF_DOCUMENT = 1
#: The search for a better plan ends after so many steps times the different lengths left at each; at a step, it tries so many fillings.
MOST_WORK, MOST_FILLINGS = 100_000, 8
#: Documents that a task encodes at a time.
BATCH = 500
#: With so many pieces or fewer, sequences are filled one by one instead of all that can be filled alike.
ONE_BY_ONE = 60

#: Sequences filled alike: how many, and the lengths in each with their number.
Group = tuple[int, tuple[tuple[int, int], ...]]


def best_fit(counts: dict[int, int], length: int) -> list[Group]:
    """Put each piece, longest first, into the fullest sequence that has room for it."""
    open_: dict[int, list[Group]] = {}
    rooms = np.zeros(length + 1, bool)

    def put(room: int, copies: int, filling: tuple) -> None:
        if copies:
            open_.setdefault(room, []).append((copies, filling))
            rooms[room] = True

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            fitting = np.flatnonzero(rooms[size:])
            if not len(fitting):
                each = length // size
                put(length - size * each, left // each, ((size, each),))
                if left % each:
                    put(length - size * (left % each), 1, ((size, left % each),))
                break
            room = size + int(fitting[0])
            copies, filling = open_[room].pop()
            rooms[room] = bool(open_[room])
            each = min(room // size, left)
            used = min(copies, left // each)
            put(room - size * each, used, (*filling, (size, each)))
            put(room, copies - used, filling)
            left -= used * each
    return [group for groups in open_.values() for group in groups]


def fillings(counts: dict[int, int], room: int, most: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Up to ``most`` undominated ways to fill ``room``, as (room left, lengths with their number), those with longer pieces first.

    A filling is dominated if a piece left out could take the place of one or more in it.
    """
    sizes = sorted((s for s, n in counts.items() if n and s <= room), reverse=True)
    found, tried = [], 0

    def dominated(chosen: list[tuple[int, int]], left: int) -> bool:
        sums, taken = 1, dict(chosen)
        for size, n in chosen:
            for _ in range(n):
                sums |= sums << size
        for size in sizes:
            if counts[size] > taken.get(size, 0):
                # A sum of chosen pieces just below the one left out, or nothing at all if that one still fits.
                low = max(0, size - left)
                if sums >> low & ((1 << size - low) - 1):
                    return True
        return False

    def go(at: int, left: int, chosen: list[tuple[int, int]]) -> None:
        nonlocal tried
        whole = True
        for i in range(bisect_left(sizes, -left, at, key=lambda size: -size), len(sizes)):
            whole = False
            for n in range(min(counts[sizes[i]], left // sizes[i]), 0, -1):
                if len(found) >= most or tried >= 20 * most:
                    return
                go(i + 1, left - n * sizes[i], [*chosen, (sizes[i], n)])
        if whole:
            tried += 1
            if not dominated(chosen, left):
                found.append((left, tuple(chosen)))

    go(0, room, [])
    return found


def fewest(counts: dict[int, int], length: int) -> int:
    """A number of sequences that no plan can do without.

    Pieces of ``k`` tokens or more don't fit beside those longer than ``length - k``,
    and of those longer than half a sequence each needs its own.
    """
    number = np.zeros(length + 2, object)
    for size, n in counts.items():
        number[size] = n
    tokens = number * np.arange(length + 2)
    above, tokens_from = np.cumsum(number[::-1])[::-1], np.cumsum(tokens[::-1])[::-1]
    half = length // 2
    return max(above[half + 1] + max(0, -(-(tokens_from[k] - tokens_from[length - k + 1] - (above[half + 1] - above[length - k + 1]) * length) // length))
               for k in range(1, half + 1)) if length > 1 else above[1]


def plan_sequences(counts: dict[int, int], length: int) -> list[Group]:
    """Fill as few sequences as possible with ``counts[size]`` pieces of each size."""
    least, total = fewest(counts, length), sum(size * n for size, n in counts.items())
    best = best_fit(counts, length)
    used = sum(copies for copies, _ in best)

    def branches(left: dict[int, int], waste: int) -> Iterator[tuple[dict[int, int], Group, int]]:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        for room, filling in sorted(fillings(others, length - longest, MOST_FILLINGS), key=lambda f: f[0]):
            parts = dict(filling)
            parts[longest] = parts.get(longest, 0) + 1
            copies = 1 if sum(left.values()) <= ONE_BY_ONE else min(left[size] // n for size, n in parts.items())
            if waste + room * copies > (used - 1) * length - total:
                return
            rest = {size: n - copies * parts.get(size, 0) for size, n in left.items()}
            yield {size: n for size, n in rest.items() if n}, (copies, tuple(parts.items())), waste + room * copies

    filled: list[Group] = []
    open_ = [branches(counts, 0)] if used > least else []
    work = 0
    while open_ and used > least and work < MOST_WORK:
        step = next(open_[-1], None)
        if step is None:
            open_.pop()
            del filled[len(open_) - 1 if open_ else 0:]
            continue
        left, group, waste = step
        work += len(left)
        filled.append(group)
        rest = best_fit(left, length)
        number = sum(copies for copies, _ in filled + rest)
        if number < used:
            best, used = filled + rest, number
        if left:
            open_.append(branches(left, waste))
        else:
            filled.pop()
    return best


def _cut(batches: Iterator[pa.RecordBatch], words: str, length: int) -> Iterator[pa.RecordBatch]:
    encoder, part = word_encoder(words), TaskContext.get().partitionId()
    seen = np.zeros(length + 1, np.int64)
    for batch in batches:
        for at in range(0, len(batch), BATCH):
            docs = batch.slice(at, BATCH)
            ids, ends = encoder.encode(docs.column("text"))
            ids, ends = np.insert(ids, ends, END_OF_DOCUMENT), ends + np.arange(1, len(ends) + 1)
            sizes = np.diff(ends, prepend=0)
            pieces = -(-sizes // length)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(owner)) - (np.cumsum(pieces) - pieces)[owner]
            lengths = np.minimum(sizes[owner] - piece * length, length)
            starts = (ends - sizes)[owner] + piece * length
            # How many pieces of the same length came before in this part.
            order = np.argsort(lengths, kind="stable")
            nth = np.empty(len(order), np.int64)
            nth[order] = np.arange(len(order)) - np.searchsorted(lengths[order], lengths[order])
            nth += seen[lengths]
            seen += np.bincount(lengths, minlength=length + 1)
            yield pa.RecordBatch.from_arrays([
                docs.column("doc_id").take(pa.array(owner)), pa.array(piece), pa.array(piece * length), pa.array(lengths),
                token_pieces(ids, starts + lengths),
                pa.array(np.full(len(owner), part)), pa.array(nth)], ["doc_id", "piece", "start", "length", "tokens", "part", "nth"])


def cut_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 4096) -> DataFrame:
    """Token pieces of ``docs`` (``doc_id, text``): one for each document that fits into ``length`` tokens, several for longer ones.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``tokens`` (little-endian unsigned 32-bit ids) and,
    for numbering, ``part`` and ``nth``.  Each document ends with token 1; null
    and empty texts are that token alone.  Repeated rows are documents of their
    own.  ``tokenizer`` is a word-level vocabulary file, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    words = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _cut(batches, words.value, length),
        "doc_id long, piece long, start long, length long, tokens binary, part long, nth long")


def _seats(plan: list[Group], counts: dict[int, int]) -> tuple[np.ndarray, ...]:
    """Runs of equally long pieces that take the same place in sequences filled alike.

    Pieces are numbered by length; returned are the first number of each run,
    pieces per sequence, first sequence, offset and length.
    """
    next_, at = {}, 0
    for size in sorted(counts):
        next_[size], at = at, at + counts[size]
    runs, sequence = [], 0
    for copies, filling in plan:
        offset = 0
        for size, n in filling:
            runs.append((next_[size], n, sequence, offset, size))
            next_[size] += copies * n
            offset += n * size
        sequence += copies
    return tuple(np.array(sorted(runs), np.int64).reshape(-1, 5).T)


def fill_sequences(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces``, which have ``part`` and ``nth`` as ``cut_documents`` returns them."""
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    counts = {r.length: r.pieces for r in per_part.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    seats = pieces.sparkSession.sparkContext.broadcast(_seats(plan_sequences(counts, length), counts))
    shorter, at = {}, 0
    for size in sorted(counts):
        shorter[size], at = at, at + counts[size]
    first = np.zeros(length + 1, np.int64)
    first[list(shorter)] = list(shorter.values())

    @F.arrow_udf("sequence_id long, offset long")
    def seat(size: pa.Array, rank: pa.Array) -> pa.Array:
        starts, each, sequence, offset, _ = seats.value
        size = size.to_numpy()
        number = first[size] + rank.to_numpy()
        run = np.searchsorted(starts, number, "right") - 1
        turn = number - starts[run]
        return pa.StructArray.from_arrays([pa.array(sequence[run] + turn // each[run]), pa.array(offset[run] + turn % each[run] * size)], ["sequence_id", "offset"])

    earlier = F.sum("pieces").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = per_part.select("part", "length", F.coalesce(earlier, F.lit(0)).alias("before"))
    return pieces.join(before, ["part", "length"]).withColumn("seat", seat("length", F.col("before") + F.col("nth"))) \
        .select(*(c for c in pieces.columns if c not in ("part", "nth")), "seat.*")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 4096) -> DataFrame:
    """Pieces of ``docs`` as in ``cut_documents``, with their ``sequence_id`` and ``offset``; sequences are filled without gaps from 0."""
    with batch_rows(docs.sparkSession, BATCH):
        pieces = materialise(cut_documents(docs, tokenizer, length), "pieces", "zstd")
    return fill_sequences(pieces, length)


def run_fill_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in as few sequences of 4096 tokens as possible, with checksums instead of the tokens."""
    pieces = cut_documents(load(spark, base_dir, "documents"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "part", "nth")
    with batch_rows(spark, BATCH):
        stored = materialise(digests, "pieces")
    return fill_sequences(stored)
