"""Toxicity scores from a small recurrent network.

A text is read as overlapping windows of words. Each word enters as a
word vector plus the mean of its character-gram vectors, so unseen spellings are
understood from their parts. A gated recurrent network reads the window in both
directions, attention picks out the words that matter, and a text is as toxic as
its worst window. Training runs in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import hashing
from strata.llm.memory import give_back
from strata.session import read_table

# Executors get the functions below by value and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(hashing)

WORD = re.compile(r"[^\W_]+")
WINDOW, STRIDE = 64, 48
#: Labelled texts of each class to train on, at most.
SAMPLE_PER_CLASS = 2500
#: Words of a text that teach, at most; longer ones teach through that many in windows from all over.
TEACHING_WORDS = 1500
STEPS, BATCH, RATE = 500, 48, 0.012
WORD_ROWS, GRAM_ROWS = 1 << 14, 1 << 15
GRAM_SIZES = (3, 5)
WIDTH, HIDDEN = 12, 8
#: Words read at a time, and distinct words kept between batches of a task.
CHUNK_WORDS, KEPT_WORDS = 150_000, 200_000
TOXIC_FROM = 0.3


def word_features(words: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Rows of the word table, and for each gram size the rows of the gram table with where each word's begin."""
    raw = [(b"<" + w.encode() + b">").ljust(max(GRAM_SIZES), b">") for w in words]
    data = np.frombuffer(b"".join(raw), np.uint8)
    lengths = np.array([len(r) for r in raw])
    ends = np.cumsum(lengths)
    starts = ends - lengths
    left = np.repeat(ends, lengths) - np.arange(len(data))  # bytes to the end of the word
    grams = []
    for size in GRAM_SIZES:
        inside = left[:len(data) - size + 1] >= size
        rows = hashing.gram_hashes(data, size)[inside] % np.uint64(GRAM_ROWS)
        grams.append((rows.astype(np.int64), starts - np.arange(len(raw)) * (size - 1)))
    return (hashing.piece_hashes(data, starts, ends) % np.uint64(WORD_ROWS)).astype(np.int64), grams


def new_model(seed: int = 7) -> dict[str, np.ndarray]:
    """Untrained weights."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    return {
        "words": draw(WORD_ROWS, WIDTH, scale=0.05), "grams": draw(GRAM_ROWS, WIDTH, scale=0.1),
        "input": draw(WIDTH, 6 * HIDDEN, scale=WIDTH ** -0.5), "bias": np.zeros(6 * HIDDEN, np.float32),
        "forth": draw(HIDDEN, 3 * HIDDEN, scale=HIDDEN ** -0.5), "back": draw(HIDDEN, 3 * HIDDEN, scale=HIDDEN ** -0.5),
        "attention": draw(2 * HIDDEN, scale=0.3), "out": draw(2 * HIDDEN, scale=0.3), "offset": np.zeros(1, np.float32),
    }


def _pick(features: tuple, ids: np.ndarray) -> tuple:
    """The features of some of the words."""
    rows, grams = features
    picked = []
    for of_size, first in grams:
        counts = np.diff(first, append=len(of_size))[ids]
        begin = np.cumsum(counts) - counts
        picked.append((of_size[np.repeat(first[ids] - begin, counts) + np.arange(counts.sum())], begin))
    return rows[ids], picked


def embed(model: dict, features: tuple) -> np.ndarray:
    """Word vectors: the word's own plus the mean of its grams, for each gram size."""
    rows, grams = features
    vectors = model["words"][rows]
    for of_size, first in grams:
        counts = np.diff(first, append=len(of_size))[:, None]
        vectors = vectors + np.add.reduceat(model["grams"][of_size], first) / counts
    return vectors.astype(np.float32)


def _read(inputs: np.ndarray, mask: np.ndarray, weights: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States of one direction over [time, window]; with ``keep`` also what the way back needs."""
    h, states, trace = np.zeros((inputs.shape[1], HIDDEN), np.float32), [], []
    for x, m in zip(inputs, mask):
        u = h @ weights
        gates = 0.5 * np.tanh(0.5 * (x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])) + 0.5
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        n = np.tanh(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
        if keep:
            trace.append((h, z, r, n, u[:, 2 * HIDDEN:]))
        h = (n + z * (h - n)) * m[:, None]
        states.append(h)
    return np.stack(states), trace


def _unread(grad: np.ndarray, mask: np.ndarray, weights: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights."""
    dh, dw, dx = np.zeros_like(grad[0]), np.zeros_like(weights), []
    for g, m, (h, z, r, n, un) in zip(grad[::-1], mask[::-1], trace[::-1]):
        d = (dh + g) * m[:, None]
        dn = d * (1 - z) * (1 - n * n)
        dz, dr = d * (h - n) * z * (1 - z), dn * un * r * (1 - r)
        a = np.concatenate([dz, dr, dn * r], 1)
        dw += h.T @ a
        dh = d * z + a @ weights.T
        dx.append(np.concatenate([dz, dr, dn], 1))
    return np.stack(dx[::-1]), dw


def _forward(model: dict, inputs: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Logit of each window; ``inputs`` is [time, window, 6 * HIDDEN], ``mask`` is [time, window]."""
    forth, t1 = _read(inputs[:, :, :3 * HIDDEN], mask, model["forth"], keep)
    back, t2 = _read(inputs[::-1, :, 3 * HIDDEN:], mask[::-1], model["back"], keep)
    states = np.concatenate([forth, back[::-1]], 2)
    weight = np.exp(states @ model["attention"]) * mask
    weight /= weight.sum(0)
    pooled = (weight[:, :, None] * states).sum(0)
    return pooled @ model["out"] + model["offset"], (states, weight, pooled, t1, t2)


def _gradients(model: dict, inputs: np.ndarray, mask: np.ndarray, error: np.ndarray, kept: tuple) -> tuple[dict, np.ndarray]:
    states, weight, pooled, t1, t2 = kept
    dpool = error[:, None] * model["out"]
    dweight = (states * dpool).sum(2)
    dscore = weight * (dweight - (weight * dweight).sum(0))
    dstates = weight[:, :, None] * dpool + dscore[:, :, None] * model["attention"]
    dx1, dw1 = _unread(dstates[:, :, :HIDDEN], mask, model["forth"], t1)
    dx2, dw2 = _unread(dstates[::-1, :, HIDDEN:], mask[::-1], model["back"], t2)
    return {"forth": dw1, "back": dw2, "out": error @ pooled, "offset": error.sum(keepdims=True),
            "attention": (dscore[:, :, None] * states).sum((0, 1))}, np.concatenate([dx1, dx2[::-1]], 2)


def _sum_rows(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sums of the ``values`` that share a row number."""
    return np.stack([np.bincount(rows, column, count) for column in values.T], 1).astype(np.float32)


def windows_of(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows over texts laid end to end: [time, window] places and mask, and each window's text."""
    per_text = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(lengths)), per_text)
    ends = np.cumsum(lengths)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    places = (ends - lengths)[text] + nth * STRIDE + np.arange(WINDOW)[:, None]
    mask = places < ends[text]
    return np.where(mask, places, 0), mask.astype(np.float32), text


def train(texts: list[str], labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the network: in every step each text teaches through its currently worst window."""
    model, rng = new_model(seed), np.random.default_rng(seed)
    vocabulary: dict[str, int] = {}
    texts_ids = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in WORD.findall((t or "").lower())], np.int64)
                 for t in texts]
    usable = [np.array([i for i, x in enumerate(texts_ids) if len(x) and labels[i] == y], np.int64)
              for y in (0, 1)]
    if not all(len(u) for u in usable):  # one class only: nothing to tell apart
        model["out"][:] = 0
        model["offset"][:] = 4.0 if len(usable[1]) else -4.0
        return model
    features = word_features(list(vocabulary))
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(u, BATCH // 2) for u in usable])
        parts = [texts_ids[i] for i in chosen]
        used, ids = np.unique(np.concatenate(parts), return_inverse=True)
        table = embed(model, _pick(features, used)) @ model["input"] + model["bias"]
        places, mask, text = windows_of(np.array([len(p) for p in parts]))
        logits, _ = _forward(model, table[ids[places]], mask)
        order = np.lexsort((logits, text))
        worst = order[np.append(np.flatnonzero(np.diff(text[order])), len(order) - 1)]
        mask = mask[:, worst]
        read, places = np.unique(ids[places[:, worst]], return_inverse=True)
        rows, grams = _pick(features, used[read])
        vectors = embed(model, (rows, grams))
        inputs = table[read][places]
        logits, kept = _forward(model, inputs, mask, keep=True)
        error = ((1 / (1 + np.exp(-logits)) - labels[chosen]) / len(chosen)).astype(np.float32)
        grad, dinputs = _gradients(model, inputs, mask, error, kept)
        dtable = _sum_rows(places.ravel(), (dinputs * mask[:, :, None]).reshape(-1, 6 * HIDDEN), len(read))
        grad["input"], grad["bias"] = vectors.T @ dtable, dtable.sum(0)
        dvectors = dtable @ model["input"].T
        grad["words"], grad["grams"] = _sum_rows(rows, dvectors, WORD_ROWS), np.zeros_like(model["grams"])
        for of_size, first in grams:
            counts = np.diff(first, append=len(of_size))
            grad["grams"] += _sum_rows(of_size, np.repeat(dvectors / counts[:, None], counts, 0), GRAM_ROWS)
        rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grad.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            model[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return model


class Scorer:
    """Scores texts with a trained model, remembering the words it has met."""

    def __init__(self, model: dict[str, np.ndarray]) -> None:
        self.model, self.ids = model, {}
        self.table = np.zeros((0, 6 * HIDDEN), np.float32)

    def _look_up(self, words: list[str]) -> np.ndarray:
        if len(self.ids) > KEPT_WORDS:
            self.ids, self.table = {}, self.table[:0]
        known = len(self.ids)
        out = np.array([self.ids.setdefault(w, len(self.ids)) for w in words], np.int64)
        if len(self.ids) > known:
            vectors = embed(self.model, word_features(list(self.ids)[known:]))
            self.table = np.concatenate([self.table, vectors @ self.model["input"] + self.model["bias"]])
        return out

    def _worst(self, words: list[str], lengths: list[int]) -> np.ndarray:
        worst = np.full(len(lengths), -np.inf, np.float32)
        if words:
            ids = self._look_up(words)
            places, mask, text = windows_of(np.array(lengths))
            for at in range(0, len(text), 2048):
                part = slice(at, at + 2048)
                logits, _ = _forward(self.model, self.table[ids[places[:, part]]], mask[:, part])
                np.maximum.at(worst, text[part], logits.astype(np.float32))
        return worst

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; 0 for texts without words."""
        worst = np.full(len(texts), -np.inf, np.float32)
        words: list[str] = []
        lengths: list[int] = []
        owners: list[int] = []

        def flush() -> None:
            np.maximum.at(worst, np.array(owners, np.int64), self._worst(words, lengths))
            words.clear(), lengths.clear(), owners.clear()

        for i, text in enumerate(texts):
            found = WORD.findall((text or "").lower())
            # A very long text is read in stretches that overlap by a whole window.
            for at in range(0, max(1, len(found) - WINDOW), CHUNK_WORDS - WINDOW):
                part = found[at:at + CHUNK_WORDS]
                words += part
                lengths.append(len(part))
                owners.append(i)
                if len(words) >= CHUNK_WORDS:
                    flush()
        flush()
        return 1 / (1 + np.exp(-worst.astype(np.float64)))


def _teaching_part(texts: pd.Series) -> pd.DataFrame:
    """What each text teaches through, and whether that is the whole of it."""
    out = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        whole, count = len(words) <= TEACHING_WORDS, TEACHING_WORDS // WINDOW
        starts = [] if whole else np.linspace(0, len(words) - WINDOW, count).astype(int)
        out.append((" ".join(words if whole else [w for at in starts for w in words[at:at + WINDOW]]), whole))
    return pd.DataFrame(out, columns=["text", "whole"])


def sample_labelled(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                    per_class: int = SAMPLE_PER_CLASS) -> pd.DataFrame:
    """At most ``per_class`` texts of each class, picked by a hash of the key, cut to what they teach through before they leave their tasks.

    Any window of a long text of class 0 is an example of that class. One of class 1
    may have its reason elsewhere, so long ones teach only where no shorter one is.
    """
    chosen = None
    for value in (0, 1):
        part = (labels.where(F.col(label) == value).select(key, F.col(label).cast("int").alias("label__"))
                .orderBy(F.xxhash64(key), key).limit(per_class))
        chosen = part if chosen is None else chosen.unionByName(part)
    part = F.pandas_udf(_teaching_part, "text string, whole boolean")(F.col(text))
    rows = docs.select(key, text).join(F.broadcast(chosen), key).select(key, "label__", part.alias("part__")).select(
        key, "label__", F.col("part__.text").alias("text__"), F.col("part__.whole").alias("whole__")).toPandas().sort_values(
        [key, "label__", "text__"], ignore_index=True)
    toxic = rows["label__"] == 1
    return rows[~toxic | rows["whole__"] | (not (toxic & rows["whole__"] & (rows["text__"] != "")).any())]


def score_texts(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text", name: str = "score") -> DataFrame:
    """Add column ``name`` with each text's score from 0 to 1.

    Null and empty texts score 0; an empty table stays empty; other columns are
    kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for batch in batches:
            give_back()
            yield pd.Series(scorer.score(batch.tolist()))

    return docs.withColumn(name, F.pandas_udf(run, "double")(F.col(text)))


def held_out(key: str) -> Column:
    """Whether a row is kept from training, to measure the model on."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> dict[str, np.ndarray]:
    """Train on labelled rows that are not held out."""
    sample = sample_labelled(docs, labels.where(~held_out(key)), key, text, label)
    return train(sample["text__"].tolist(), sample["label__"].to_numpy(np.float32))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and class of every document, from a model trained on the labels."""
    docs = read_table(spark, base_dir, "documents")
    model = fit(docs, read_table(spark, base_dir, "labels"))
    return score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
