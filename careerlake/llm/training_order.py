"""Write token sequences in training order, as files of fixed-size records.

Training reads its sequences in random order, and storage is fast when
they are read one after the other.  So each sequence gets a *slot*, its place in the
training order, and is written there.  The order is a keyed permutation: a
Feistel network scrambles the sequence's number, and scrambles it again while
the result lies outside the table ("cycle walking").  Every slot is taken
exactly once, without sorting by random numbers or a table of places, and the
same key gives the same order again.

Slots are cut into ranges, and each range is one file in which every record
takes the same number of bytes, two for each token.  A training run that stopped after some slots
goes on from there by skipping whole files and then whole records.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careerlake.llm.tables import batch_rows, materialise, release_memory
from careerlake.llm.tokens import token_pieces, vocabulary, word_encoder
from careerlake.session import checkpoint_dir, load

LENGTH = 4096
#: Records in a file; 8 MB at 4096 tokens.
PER_SHARD = 1024
#: Bytes of a token in the files; two are enough for vocabularies of up to 65,536 tokens.
WIDTH = 2
#: How hard the shuffled sequences are compressed.
LEVEL = 3
END_OF_DOCUMENT, PADDING = 2, 0
KEY = 20_240_229
ROUNDS = 6
#: Documents that are encoded at a time.
BLOCK = 1_000
#: Sequences that are written or read at a time; 4 MB at 4096 tokens.
RECORDS = 256

_SEQUENCES = "part int, place long, tokens binary, n_tokens long, doc_ids array<long>"


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The place of each ``index`` (0 to n - 1) in the random order of n things that ``key`` names."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.SeedSequence(key).generate_state(ROUNDS, np.uint64)

    def scramble(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(32) & low)
        return left << half | right

    out = scramble(index.astype(np.uint64))
    while len(outside := np.flatnonzero(out >= n)):
        out[outside] = scramble(out[outside])
    return out.astype(np.int64)


def _windows(ids: np.ndarray, doc_ends: np.ndarray, doc_ids: pa.Array, length: int, place: int) -> pa.RecordBatch:
    """The stream ``ids`` as records of ``length`` tokens; only the last may be short and gets padding."""
    starts = np.arange(0, len(ids), length)
    n_tokens = np.minimum(length, len(ids) - starts)
    first, last = np.searchsorted(doc_ends, starts, "right"), np.searchsorted(doc_ends, starts + n_tokens - 1, "right")
    sizes = last - first + 1
    list_ends = np.concatenate(([0], np.cumsum(sizes)))
    members = np.arange(list_ends[-1]) + np.repeat(first - list_ends[:-1], sizes)
    padded = np.full(len(starts) * length, PADDING, "<u4")
    padded[:len(ids)] = ids
    return pa.RecordBatch.from_arrays([
        pa.array([TaskContext.get().partitionId()] * len(starts), pa.int32()), pa.array(np.arange(len(starts)) + place),
        token_pieces(padded, starts + length), pa.array(n_tokens),
        pa.ListArray.from_arrays(pa.array(list_ends, pa.int32()), doc_ids.take(pa.array(members))),
    ], ["part", "place", "tokens", "n_tokens", "doc_ids"])


def _stream(batches: Iterator[pa.RecordBatch], words: str, length: int) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(words)
    ids, doc_ends, doc_ids, place = np.empty(0, np.uint32), np.empty(0, np.int64), pa.array([], pa.int64()), 0
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            new, ends = encoder.encode(part.column("text"))
            doc_ends = np.concatenate((doc_ends, ends + np.arange(1, len(ends) + 1) + len(ids)))
            ids = np.concatenate((ids, np.insert(new, ends, END_OF_DOCUMENT)))
            doc_ids = pa.concat_arrays([doc_ids, part.column("doc_id")])
            full = len(ids) // length * length
            if full:
                out = _windows(ids[:full], doc_ends, doc_ids, length, place)
                place += len(out)
                gone = int(np.searchsorted(doc_ends, full, "right"))
                ids, doc_ends, doc_ids = ids[full:].copy(), doc_ends[gone:] - full, doc_ids[gone:]
                yield out
        release_memory()
    if len(ids):
        yield _windows(ids, doc_ends, doc_ids, length, place)


def order_sequences(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, key: int = KEY) -> DataFrame:
    """``docs`` (``doc_id, text``) as sequences of ``length`` tokens, each with its slot in the training order.

    Returns ``slot`` (from 0, without gaps), ``tokens`` (little-endian unsigned
    32-bit ids, padded), ``n_tokens`` (without padding) and ``doc_ids`` (the
    documents in it, in order).  Each document ends with token 2, and the next
    one follows in the same sequence; only the last sequence of an input
    partition has padding.  Null and empty texts are that token alone, repeated
    rows are documents of their own, and null ids stay null.  Further columns
    are ignored.  ``tokenizer`` is a word-level vocabulary file, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    words = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer))
    with batch_rows(docs.sparkSession, BLOCK):
        stored = materialise(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            lambda batches: _stream(batches, words.value, length), _SEQUENCES), "sequences", "zstd")
    sizes = stored.groupBy("part").agg(F.count("*").alias("size"))
    # One row for each input partition.
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    n = stored.count()

    @F.arrow_udf("long")
    def slot(index: pa.Array) -> pa.Array:
        word_encoder.cache_clear()  # this worker has encoded its texts; the files need the memory
        return pa.array(permuted(index.to_numpy(), n, key))

    return stored.join(F.broadcast(before), "part").select(slot(F.col("before") + F.col("place")).alias("slot"), "tokens", "n_tokens", "doc_ids")


def write_shards(sequences: DataFrame, folder: str, length: int = LENGTH, per_shard: int = PER_SHARD, width: int = WIDTH) -> None:
    """Write ``slot, tokens`` to the new ``folder``: slots 0 to ``per_shard`` - 1 to ``shard=0``, and so on.

    A record is its tokens in ``width`` (2 or 4) bytes each, little-endian, and
    a zero of the same width.  That of a slot starts at byte
    ``slot % per_shard * (length + 1) * width`` of its shard's only file.  Tokens
    that ``width`` can't hold are an error.  A task writes a whole shard; one
    that is lost is written again, and files appear only when they are complete.
    """
    @F.arrow_udf("binary")
    def packed(tokens: pa.Array) -> pa.Array:
        codec, out = pa.Codec("zstd", LEVEL), []
        for one in tokens:
            ids = np.frombuffer(one.as_buffer(), "<u4")
            if int(ids.max(initial=0)) >> 8 * width:
                raise ValueError(f"token {ids.max()} takes more than {width} bytes")
            out.append(codec.compress(ids.astype(f"<u{width}"), asbytes=True))
        return pa.array(out, pa.binary())

    @F.arrow_udf("binary")
    def record(tokens: pa.Array) -> pa.Array:
        # The writer adds the record's last byte as the end of a line.
        codec, end = pa.Codec("zstd"), bytes(width - 1)
        return pa.array([codec.decompress(one.as_buffer(), length * width, asbytes=True) + end for one in tokens], pa.binary())

    shards = max(1, -(-sequences.count() // per_shard))
    # Compressed, because the shuffle lies on disk beside the sequences and the files.
    records = sequences.select(F.expr(f"int(slot div {per_shard})").alias("shard"), "slot", packed("tokens").alias("tokens")) \
        .repartitionById(shards, F.col("shard")).select("shard", "slot", record("tokens").alias("record")) \
        .sortWithinPartitions("shard", "slot") \
        .select(F.col("record").cast("string"), "shard")
    with batch_rows(sequences.sparkSession, RECORDS):
        records.write.partitionBy("shard").text(folder, lineSep="\0")


def read_shards(spark: SparkSession, folder: str, first_slot: int = 0, length: int = LENGTH, per_shard: int = PER_SHARD, width: int = WIDTH) -> DataFrame:
    """``shard, slot, tokens`` of the written sequences from ``first_slot`` on; earlier shards aren't opened.

    ``tokens`` are little-endian unsigned 32-bit ids again.
    """
    files = spark.read.format("binaryFile").load(folder)
    if "shard" not in files.columns:  # nothing was written
        files = files.withColumn("shard", F.lit(None).cast("int"))
    files = files.filter(F.col("shard") >= first_slot // per_shard)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                data = np.frombuffer(content.as_buffer(), f"<u{width}").reshape(-1, length + 1)
                first = max(0, first_slot - shard * per_shard)
                for at in range(first, len(data), RECORDS):
                    some = data[at:at + RECORDS, :length].astype("<u4")
                    yield pa.RecordBatch.from_arrays([pa.array([shard] * len(some), pa.int32()), pa.array(np.arange(len(some)) + shard * per_shard + at),
                                                      pa.array([one.tobytes() for one in some], pa.binary())], ["shard", "slot", "tokens"])

    return files.select("shard", "content").mapInArrow(records, "shard int, slot long, tokens binary")


def run_write_training_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents in training order; what each slot of the files holds."""
    sequences = order_sequences(load(spark, base_dir, "documents").select("doc_id", "text"))
    folder = f"{checkpoint_dir(spark)}/training-order-{uuid.uuid4().hex}"
    write_shards(sequences, folder)
    written = read_shards(spark, folder).select("slot", "shard", F.crc32("tokens").alias("ids_crc32"))
    return written.join(sequences.select("slot", "n_tokens", "doc_ids"), "slot")
