"""Quality of documents by attention over their passages.

Only documents are labelled, but often a few passages give a document away:
a table that lost its layout, one phrase over and over.  A text is therefore
cut into passages, each passage is encoded, and a gated attention layer learns
from the document labels how much each one counts.  The weighted mean of the
encoded passages is what the classifier sees.

Passages are described by their characters and by repetition, not by their
words, so that the model carries over to texts in other languages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlake.llm.labelled import as_bytes, fit_in_one_task, held_out, score_texts, training_sample
from careerlake.session import load

#: Bytes in a passage.
PASSAGE = 600
#: Documents that the model is fitted on at most, size of its layers, and steps of fitting.
MOST_DOCUMENTS, ENCODED, GATES, STEPS = 6_000, 16, 8, 400
GOOD = 0.5
#: Characters whose share in a passage is measured: single marks, and groups.
MARKS = b".,|!?$%&*#@:;/=<>{}()[]_-\"'\n"
_WORDS_BACK = (1, 2)


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and how many passages end by each text's end.  Every text has one at least."""
    data, text_ends = as_bytes(texts)
    text_starts = np.concatenate(([0], text_ends[:-1]))[: len(text_ends)]
    count = np.maximum(1, (text_ends - text_starts) // PASSAGE)
    last = np.cumsum(count)
    nth = np.arange(last[-1] if len(last) else 0) - np.repeat(last - count, count)
    starts = np.repeat(text_starts, count) + nth * np.repeat((text_ends - text_starts) // count, count)
    if not len(starts):
        return np.empty((0, len(MARKS) + 7 + len(_WORDS_BACK))), last
    length = np.diff(np.append(starts, len(data)))

    kind = np.zeros(256, np.uint8)  # 1 and more: a mark; then lower case, upper case, digit, white space, beyond ASCII, other
    n = len(MARKS)
    kind[:], kind[97:123], kind[65:91], kind[48:58], kind[[9, 13, 32]], kind[128:] = n + 5, n, n + 1, n + 2, n + 3, n + 4
    kind[np.frombuffer(MARKS, np.uint8)] = np.arange(n)
    passage = np.repeat(np.arange(len(starts), dtype=np.int64), length)
    shares = np.bincount(passage * (n + 6) + kind[data], minlength=len(starts) * (n + 6)).reshape(-1, n + 6) / length[:, None]

    # Words that equal the one before, or the one before that, by their first eight bytes.
    space = data <= 32
    word = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    code, inside = np.zeros(len(word), np.uint64), np.ones(len(word), bool)
    for i in range(8):
        byte = padded[word + i]
        inside &= byte > 32
        code = code << np.uint64(8) | np.where(inside, byte, 0).astype(np.uint64)
    words = np.maximum(np.bincount(passage[word], minlength=len(starts)), 1)
    repeated = [np.bincount(passage[word[back:]], code[back:] == code[:-back], len(starts)) / words for back in _WORDS_BACK]
    return np.column_stack((np.sqrt(shares), *repeated, np.log(length / words))), last


def _attend(x: np.ndarray, ends: np.ndarray, m: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Everything from the encoded passages to the documents' scores."""
    starts = np.concatenate(([0], ends[:-1]))
    h = np.tanh(x @ m["encode"] + m["encode_bias"])
    v, u = np.tanh(h @ m["view"]), 1 / (1 + np.exp(-h @ m["gate"]))
    e = (v * u) @ m["attend"]
    doc = np.repeat(np.arange(len(ends)), ends - starts)
    a = np.exp(e - np.maximum.reduceat(e, starts)[doc])
    a /= np.add.reduceat(a, starts)[doc]
    z = np.add.reduceat(a[:, None] * h, starts)
    return {"h": h, "v": v, "u": u, "a": a, "z": z, "doc": doc, "score": 1 / (1 + np.exp(-(z @ m["judge"] + m["judge_bias"])))}


def fit(texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Fit all layers together; the gradient is written out by hand."""
    x, ends = passages(texts)
    centre, scale = x.mean(0), x.std(0) + 0.02
    x = np.clip((x - centre) / scale, -8, 8)
    rng = np.random.default_rng(11)
    m = {"encode": rng.normal(0, x.shape[1]**-0.5, (x.shape[1], ENCODED)), "encode_bias": np.zeros(ENCODED),
         "view": rng.normal(0, 0.25, (ENCODED, GATES)), "gate": rng.normal(0, 0.25, (ENCODED, GATES)),
         "attend": rng.normal(0, 0.3, GATES), "judge": rng.normal(0, 0.3, ENCODED), "judge_bias": np.zeros(1)}
    mean, spread = ({k: np.zeros_like(v) for k, v in m.items()} for _ in range(2))
    balance = np.where(labels > 0, 0.5 / max(1.0, labels.sum()), 0.5 / max(1.0, (1 - labels).sum()))
    for step in range(1, STEPS + 1):
        f = _attend(x, ends, m)
        h, v, u, a, doc = f["h"], f["v"], f["u"], f["a"], f["doc"]
        by_score = balance * (f["score"] - labels)
        by_z = by_score[:, None] * m["judge"]
        by_a = (by_z[doc] * h).sum(1)
        by_e = a * (by_a - np.bincount(doc, a * by_a, len(ends))[doc])
        by_view, by_gate = (by_e[:, None] * m["attend"] * u) * (1 - v**2), (by_e[:, None] * m["attend"] * v) * u * (1 - u)
        by_h = (a[:, None] * by_z[doc] + by_view @ m["view"].T + by_gate @ m["gate"].T) * (1 - h**2)
        slopes = {"encode": x.T @ by_h, "encode_bias": by_h.sum(0), "view": h.T @ by_view, "gate": h.T @ by_gate,
                  "attend": by_e @ (v * u), "judge": by_score @ f["z"], "judge_bias": by_score.sum(keepdims=True)}
        for k, slope in slopes.items():
            slope = slope + 1e-4 * m[k]
            mean[k], spread[k] = 0.9 * mean[k] + 0.1 * slope, 0.99 * spread[k] + 0.01 * slope**2
            m[k] = m[k] - 0.02 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
    return m | {"centre": centre, "scale": scale}


def _score(texts: pa.Array, model: dict[str, np.ndarray]) -> list[pa.Array]:
    if not model or not len(texts):  # nothing to learn from
        return [pa.array(np.full(len(texts), 0.5)), pa.array([None] * len(texts), pa.int64())]
    x, ends = passages(texts)
    f = _attend(np.clip((x - model["centre"]) / model["scale"], -8, 8), ends, model)
    order = np.lexsort((-f["a"], f["doc"]))
    starts = np.concatenate(([0], ends[:-1]))
    return [pa.array(f["score"]), pa.array(order[starts] - starts)]


def score_quality(docs: DataFrame, labels: DataFrame, most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``), learning from ``labels`` (``doc_id, quality``).

    Returns ``doc_id, score`` (0 to 1, higher is better) and ``telling_passage``,
    the number of the passage with the most attention.  Null and empty texts
    are one empty passage.  The model is fitted on a sample of at most about
    ``most_documents`` labelled documents; without labels all score 0.5.
    Repeated rows score alike; further columns are ignored.
    """
    model = fit_in_one_task(training_sample(docs, labels, "quality", most_documents), fit)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return score_texts(docs, lambda texts: _score(texts, shared.value), "score double, telling_passage long")


def run_score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of all documents."""
    scored = score_quality(load(spark, base_dir, "documents"), load(spark, base_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"), "telling_passage")
