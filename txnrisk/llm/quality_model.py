"""Text quality by a factorisation machine over hashed words and structure statistics.

Besides a weight, every feature has a short vector; two features that occur together add
the product of their vectors to the score. The sum over all pairs equals half of (square of
sums minus sum of squares), so scoring costs one pass over a text's features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from txnrisk.llm.words import Words, find_words, text_groups

WORD_SLOTS = 1 << 16
FACTORS = 8
TRAIN_ROWS = 8_000   # most labelled rows the model is fitted on
EPOCHS = 15
# Shares of these byte groups describe structure: upper and lower case, digits, line
# breaks, end punctuation, exclamation marks, symbols, bars, brackets, non-ASCII.
BYTE_GROUPS = [range(65, 91), range(97, 123), range(48, 58), b"\n", b".,;:?'\"()-", b"!",
               b"#*$%&<>", b"|", b"{}[]=_\\/+~^@`", range(128, 256)]
STATISTICS = len(BYTE_GROUPS) + 6


def features(found: Words, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first entry per text, word slot, value, statistics) of every text.

    Word values are damped counts scaled to unit length per text; a text without words has
    no entries. Statistics hold byte-group shares, length, word size and repetition.
    """
    n = len(sizes)
    keys, counts = np.unique((found.text << 16) | (found.hash >> np.uint64(48)).astype(np.int64),
                             return_counts=True)
    text, slot = keys >> 16, keys & (WORD_SLOTS - 1)
    value = 1 + np.log(counts)
    value /= np.sqrt(np.bincount(text, value * value, n))[text]
    words, distinct = np.bincount(found.text, minlength=n), np.bincount(text, minlength=n)
    twice = (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])
    columns = []
    for group in BYTE_GROUPS:
        member = np.zeros(256, np.int32)
        member[list(group)] = 1
        total = np.concatenate([[0], np.cumsum(member[found.data])])
        columns.append((total[found.text_start + sizes] - total[found.text_start]) / np.maximum(sizes, 1))
    some = np.maximum(words, 1)
    columns += [np.log1p(sizes), np.log1p(words), np.bincount(found.text, found.end - found.start, n) / some,
                distinct / some, distinct / np.sqrt(some), np.bincount(found.text[1:], twice, n) / some]
    return np.searchsorted(text, np.arange(n + 1)), slot, value.astype(np.float32), np.stack(columns, axis=1)


def join_features(first: np.ndarray, slot: np.ndarray, value: np.ndarray,
                  scaled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One sparse table of word and statistic features: (text, feature, value)."""
    n, width = scaled.shape
    text = np.concatenate([np.repeat(np.arange(n), np.diff(first)), np.repeat(np.arange(n), width)])
    feature = np.concatenate([slot, np.tile(WORD_SLOTS + np.arange(width), n)])
    return text, feature, np.concatenate([value, scaled.ravel().astype(np.float32)])


def machine(text: np.ndarray, feature: np.ndarray, value: np.ndarray, n: int,
            model: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds of ``n`` texts, with the factor sums and single terms that training reuses."""
    terms = model["vectors"][feature] * value[:, None]
    sums = np.stack([np.bincount(text, terms[:, k], n) for k in range(terms.shape[1])], axis=1)
    squares = np.bincount(text, np.einsum("ij,ij->i", terms, terms), n)
    linear = np.bincount(text, model["weights"][feature] * value, n)
    return model["bias"][0] + linear + 0.5 * ((sums * sums).sum(axis=1) - squares), sums, terms


def scale(stats: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    return np.clip((stats - model["mean"]) / model["spread"], -4, 4) / 2


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(rows: list[tuple[bytes, bytes, bytes, int]], seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the machine by adaptive gradient steps on (slots, values, statistics, label)."""
    random = np.random.default_rng(seed)
    slots = [np.frombuffer(r[0], np.int32) for r in rows]
    values = [np.frombuffer(r[1], np.float32) for r in rows]
    stats = np.array([np.frombuffer(r[2], np.float64) for r in rows]).reshape(len(rows), STATISTICS)
    labels = np.array([r[3] for r in rows], float)
    size = WORD_SLOTS + STATISTICS
    model = {"bias": np.zeros(1), "weights": np.zeros(size),
             "vectors": random.normal(0, 0.05, (size, FACTORS)),
             "mean": stats.mean(axis=0) if len(rows) else np.zeros(STATISTICS),
             "spread": stats.std(axis=0) + 1e-6 if len(rows) else np.ones(STATISTICS)}
    if not len(rows):
        return model
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model["bias"][0] = np.log(rate / (1 - rate))
    scaled = scale(stats, model)
    grown_w, grown_v = np.full(size, 1e-2), np.full(size, 1e-2)
    for _ in range(EPOCHS):
        order = random.permutation(len(rows))
        for at in range(0, len(rows), 200):
            pick = order[at:at + 200]
            first = np.concatenate([[0], np.cumsum([len(slots[k]) for k in pick])])
            text, feature, value = join_features(first, np.concatenate([slots[k] for k in pick]),
                                                 np.concatenate([values[k] for k in pick]), scaled[pick])
            score, sums, terms = machine(text, feature, value, len(pick), model)
            error = (logistic(score) - labels[pick]) / len(pick)
            own, where = np.unique(feature, return_inverse=True)
            pull = error[text] * value
            step_w = np.bincount(where, pull) + 1e-6 * model["weights"][own]
            step_v = np.stack([np.bincount(where, pull * (sums[text, k] - terms[:, k]))
                               for k in range(FACTORS)], axis=1) + 1e-6 * model["vectors"][own]
            grown_w[own] += step_w ** 2 * len(pick)
            grown_v[own] += (step_v ** 2).mean(axis=1) * len(pick)
            model["weights"][own] -= 0.1 * step_w * np.sqrt(len(pick)) / np.sqrt(grown_w[own])
            model["vectors"][own] -= 0.02 * step_v * np.sqrt(len(pick)) / np.sqrt(grown_v[own])[:, None]
            model["bias"][0] -= 0.5 * error.sum()
    return model


def train_quality(docs: DataFrame, labels: DataFrame, most_rows: int = TRAIN_ROWS) -> dict[str, np.ndarray]:
    """Fit on the texts of labelled documents.

    ``labels`` holds (doc_id, label 0 or 1); rows with a null are ignored. At most
    ``most_rows`` of them, picked by a hash of the id, are used: the model has a fixed size
    and its accuracy levels off long before that bound. Texts become features on the
    executors. Without any label the model scores 0.5 everywhere.
    """
    picked = (labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(picked), "doc_id").select("label", "text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches, 1):
            first, slot, value, stats = features(find_words(texts), np.array(list(map(len, texts))))
            cut = list(zip(first[:-1], first[1:]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([slot[a:b].astype(np.int32).tobytes() for a, b in cut], pa.binary()),
                 pa.array([value[a:b].tobytes() for a, b in cut], pa.binary()),
                 pa.array([s.tobytes() for s in stats], pa.binary()), batch.column(0)],
                ["slots", "values", "stats", "label"])

    found = rows.mapInArrow(extract, "slots binary, values binary, stats binary, label int")
    return fit([tuple(r) for r in found.toLocalIterator()])


def score_quality(docs: DataFrame, model: dict[str, np.ndarray],
                  carried: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better) to the ``carried`` columns, all by default.

    Every whole text is scored in one narrow pass; the broadcast model has a fixed size. A
    null text is scored as an empty one. An input column named ``score`` is replaced.
    """
    names = [n for n in carried or docs.columns if n != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("row"),
                       F.coalesce("text", F.lit("")).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches, 1):
            first, slot, value, stats = features(find_words(texts), np.array(list(map(len, texts))))
            sparse = join_features(first, slot, value, scale(stats, shared.value))
            odds = machine(*sparse, len(texts), shared.value)[0]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(logistic(odds))], ["row", "score"])

    schema = StructType([rows.schema["row"], StructField("score", DoubleType())])
    return rows.mapInArrow(score, schema).select("row.*", "score")
