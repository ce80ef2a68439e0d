"""Toxicity of documents and of their sentences, learned from document labels alone.

Multiple-instance learning: a document is toxic if at least one of its
sentences is.  With p as the chance that a sentence is toxic, the document's is
the noisy-or 1 - product(1 - p).  Its gradient reaches the sentences, so that
those which explain the labels stand out, though none was ever labelled.

A sentence is seen as the short byte sequences in it, white space included, so
that beginnings of words count in every language.  Those that occur more often
in toxic documents than in others become the model's features.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlake.llm.labelled import LOWER, as_bytes, fit_in_one_task, held_out, score_texts, training_sample
from careerlake.session import load

#: Bytes in a sequence, and bits of the table that sequences are hashed to.
GRAM, BITS = 5, 20
#: Documents that the model is fitted on at most, features that it picks, and steps of fitting.
MOST_DOCUMENTS, FEATURES, STEPS = 6_000, 2_000, 300
#: Documents whose sequences the fit holds at a time.
AT_A_TIME = 250
#: Documents score at least this to count as toxic.
TOXIC = 0.7


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed sequences that start at each byte, ends of the sentences, and how many sentences end by each text's end."""
    data, text_ends = as_bytes(texts)
    data = LOWER[data]
    data[(data <= 32)] = 32
    ends = np.zeros(len(data), bool)
    ends[np.isin(data, np.frombuffer(b".!?", np.uint8))] = True
    ends[text_ends - 1] = True
    sentence_ends = np.flatnonzero(ends) + 1
    padded = np.concatenate((data, np.full(GRAM - 1, 32, np.uint8)))
    code = np.zeros(len(data), np.uint32)
    for i in range(GRAM):
        code = (code ^ padded[i:i + len(data)]) * np.uint32(0x01000193)
    return (code ^ code >> 15) * np.uint32(0x2C1B3C6D) >> (32 - BITS), sentence_ends, np.searchsorted(sentence_ends, text_ends, "right")


def _segment_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0.0], np.cumsum(values)))[ends], prepend=0.0)


def fit(texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Weights of the hashed sequences and the bias."""
    size, parts = 1 << BITS, range(0, len(texts), AT_A_TIME)
    toxic, other = np.zeros(size), np.zeros(size)
    for start in parts:
        grams, sentence_ends, doc_sentences = sentences(texts[start:start + AT_A_TIME])
        doc_ends = np.concatenate(([0], sentence_ends))[doc_sentences]
        once = np.unique(np.repeat(np.arange(start, start + len(doc_ends)), np.diff(doc_ends, prepend=0)) * size + grams)
        present, owner = once % size, once // size
        toxic += np.bincount(present, labels[owner], size)
        other += np.bincount(present, 1 - labels[owner], size)
    n_toxic, n_other = max(1.0, labels.sum()), max(1.0, (1 - labels).sum())
    # How far a sequence's share of toxic documents lies above that of others, in standard errors.
    share = (toxic + other) / (n_toxic + n_other)
    above = (toxic / n_toxic - other / n_other) / np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n_toxic + 1 / n_other))
    chosen = np.argsort(-above, kind="stable")[:FEATURES]
    chosen = chosen[(above[chosen] > 3.5) & (toxic[chosen] >= 3)]

    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    found, doc_sentences = [], np.empty(0, np.int64)
    for start in parts:
        grams, sentence_ends, ends = sentences(texts[start:start + AT_A_TIME])
        before = doc_sentences[-1] if start else 0
        at = np.flatnonzero(place[grams] >= 0)
        sentence = np.searchsorted(sentence_ends, at, "right") + before
        found.append(np.unique(sentence * max(1, len(chosen)) + place[grams[at]]))
        doc_sentences = np.concatenate((doc_sentences, ends + before))
    pairs = np.concatenate(found)
    sentence, feature = pairs // max(1, len(chosen)), pairs % max(1, len(chosen))
    # Sentences without a feature all score the bias, so that their number is enough.
    marked, sentence = np.unique(sentence, return_inverse=True)
    owner = np.searchsorted(doc_sentences, marked, "right")
    plain = np.diff(doc_sentences, prepend=0) - np.bincount(owner, minlength=len(labels))

    weights, bias = np.full(len(chosen), 0.5), -8.0
    mean, spread = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    balance = np.where(labels > 0, 0.5 / n_toxic, 0.5 / n_other)
    for step in range(1, STEPS + 1):
        z = np.bincount(sentence, weights[feature], len(marked)) + bias
        # -log of the chance that no sentence is toxic
        total = np.maximum(np.bincount(owner, np.logaddexp(0, z), len(labels)) + plain * np.logaddexp(0, bias), 1e-12)
        pull = balance * np.where(labels > 0, -1 / np.expm1(np.minimum(total, 50)), 1.0)
        slope = pull[owner] / (1 + np.exp(-z))
        by_bias = slope.sum() + (pull * plain).sum() / (1 + np.exp(-bias))
        gradient = np.append(np.bincount(feature, slope[sentence], len(chosen)) + 1e-5 * weights, by_bias)
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        change = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
        weights, bias = np.maximum(weights - change[:-1], 0), min(bias - change[-1], -4.0)
    table = np.zeros(size, np.float32)
    table[chosen] = weights
    return {"weights": table, "bias": np.array([bias])}


def sentence_scores(texts: pa.Array, model: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score of each sentence, where it ends among all texts' bytes, and how many sentences end by each text's end."""
    grams, ends, doc_sentences = sentences(texts)
    weights = model["weights"][grams]
    at = np.flatnonzero(weights)
    sentence = np.searchsorted(ends, at, "right")
    # A sequence counts once in a sentence.
    _, first = np.unique(sentence << BITS | grams[at], return_index=True)
    z = np.bincount(sentence[first], weights[at[first]], len(ends)) + model["bias"][0]
    return 1 / (1 + np.exp(-z)), ends, doc_sentences


def _score(texts: pa.Array, model: dict[str, np.ndarray]) -> list[pa.Array]:
    if not model:  # nothing to learn from
        return [pa.array(np.zeros(len(texts))), pa.array([[]] * len(texts), pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())])))]
    scores, ends, doc_sentences = sentence_scores(texts, model)
    # Only what lies above the score of a sentence without features counts, or else long texts would be toxic by their length.
    plain = 1 / (1 + np.exp(-model["bias"][0]))
    clean = _segment_sums(np.log1p(-np.minimum(scores, 1 - 1e-12)) - np.log1p(-plain), doc_sentences)
    starts, text_starts = np.concatenate(([0], ends)), np.concatenate(([0], ends[doc_sentences - 1]))
    bad = np.flatnonzero(scores >= 0.5)
    owner = np.searchsorted(doc_sentences, bad, "right")
    spans = pa.StructArray.from_arrays([pa.array(starts[bad] - text_starts[owner]), pa.array(ends[bad] - starts[bad]), pa.array(scores[bad])], ["start", "length", "score"])
    return [pa.array(np.clip(-np.expm1(clean), 0, 1)), pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()), spans)]


def score_toxicity(docs: DataFrame, labels: DataFrame, most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``), learning from ``labels`` (``doc_id, toxic``).

    Returns ``doc_id, score`` (0 to 1) and ``sentences``, the offending ones as
    ``start`` and ``length`` in UTF-8 bytes with their ``score``.  Null and
    empty texts score next to 0.  The model is fitted on a sample of at most
    about ``most_documents`` labelled documents; without labels all score 0.
    Repeated rows score alike; further columns are ignored.
    """
    return _scored(docs, docs, labels, "doc_id", most_documents)


def _scored(docs: DataFrame, known: DataFrame, labels: DataFrame, key: str, most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    model = fit_in_one_task(training_sample(known, labels, "toxic", most_documents), fit)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return score_texts(docs, lambda texts: _score(texts, shared.value), "score double, sentences array<struct<start:long,length:long,score:double>>", key)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC) -> DataFrame:
    """``docs`` without toxic documents; columns stay as they are."""
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return _scored(whole, docs, labels, "doc").filter(F.col("score") < threshold).select("doc.*")


def run_score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    scored = score_toxicity(load(spark, base_dir, "documents"), load(spark, base_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "sentences")
