"""Language identification by n-gram filters that answer for all languages at once.

A Bloom filter per language would need one lookup each. Here the filters are bit-sliced: slot k
holds bit k of every language's filter, so the slots of an n-gram, combined by AND, name all
languages that contain it. A text gets one count per language, corrected for the share of
n-grams that a filter of that density claims by chance; the highest corrected share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import worker_store
from txnrisk.llm.words import mixed, text_groups

GRAM = 4                 # code points of an n-gram
TRAIN_ROWS = 20_000      # most labelled documents learnt from
GRAMS_KEPT = 1 << 15     # most frequent n-grams kept per language
NEAR_TOP = 0.3           # a language holds an n-gram if its rate there is this part of the highest or more
SLOTS = 1 << 20
PROBES = 3
MOST_LANGUAGES = 64      # bits of a slot
UNKNOWN = "und"


@dataclass
class Filters:
    """``slots`` holds a bit per language; ``chance`` is the false-positive rate of each."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray


def letter_table() -> np.ndarray:
    """Which code points are letters."""
    held = worker_store("letters")
    if "table" not in held:
        held["table"] = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)
    return held["table"]


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text) of all n-grams, and which texts have a letter.

    Texts are lower-cased; whatever is no letter becomes one blank, which an n-gram may start or
    end with but not hold inside.
    """
    lowered = [t.decode().lower() for t in texts]
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1
    letter = letter_table()[codes]
    text = np.repeat(np.arange(len(texts)), sizes)
    lettered = np.bincount(text[letter], minlength=len(texts)) > 0
    padded = np.concatenate([[0] * (GRAM - 2), np.where(letter, codes, 0), [0] * (GRAM - 2)]).astype(np.uint64)
    inner = np.concatenate([[False] * (GRAM - 2), letter, [False] * (GRAM - 2)])
    n = len(padded) - GRAM + 1
    whole, value = np.ones(n, bool), np.zeros(n, np.uint64)
    for k in range(GRAM):
        value = value * np.uint64(0x110000) + padded[k:n + k]
        if 0 < k < GRAM - 1:
            whole &= inner[k:n + k]
    at = np.flatnonzero(whole)
    # The second code point of a kept n-gram is a letter, so it lies inside its text.
    return mixed(value[at]), text[at + 1 - (GRAM - 2)], lettered


def probes(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """The slots of every n-gram."""
    for k in range(PROBES):
        yield ((hashes >> np.uint64(20 * k)) & np.uint64(SLOTS - 1)).astype(np.int64)


def build_filters(languages: list[str], found: Iterator[tuple[str, int]]) -> Filters:
    """Filters from (language, n-gram hash) rows."""
    bits = np.zeros(SLOTS, np.uint64)
    hashes: dict[str, list[int]] = {name: [] for name in languages}
    for name, value in found:
        hashes[name].append(value)
    for k, name in enumerate(languages):
        own = np.array(hashes[name], np.int64).view(np.uint64)
        for slots in probes(own):
            bits[slots] |= np.uint64(1 << k)
    dense = [float(((bits >> np.uint64(k)) & np.uint64(1)).mean()) for k in range(len(languages))]
    return Filters(languages, bits, np.array(dense) ** PROBES)


def train_languages(docs: DataFrame, labels: DataFrame, most_rows: int = TRAIN_ROWS) -> Filters:
    """Learn the n-grams of every language from labelled documents.

    ``labels`` holds (doc_id, lang); rows with a null are ignored. At most ``most_rows`` documents,
    picked by a hash of the id, are read, and the most frequent n-grams of each language kept, so
    the filters have a fixed size. An n-gram that is far rarer in one language than in another,
    such as a foreign name, doesn't count as its own. Up to 64 languages are learnt; more raise an error.
    """
    picked = (labels.select("doc_id", "lang").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "lang")
              .limit(most_rows))
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(picked), "doc_id").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches, 1, 1 << 22):
            hashes, text, _ = grams(texts)
            langs = batch.column(0).to_pylist()
            names = sorted(set(langs))
            lang = np.array([names.index(v) for v in langs])[text]
            for k, name in enumerate(names):
                value, n = np.unique(hashes[lang == k], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(value), pa.string()), pa.array(value.view(np.int64)),
                                                  pa.array(n, pa.int64())], ["lang", "gram", "n"])

    counted = (rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram")
               .agg(F.sum("n").alias("n")))
    rate = F.col("n") / F.col("total")
    typical = (counted.join(F.broadcast(counted.groupBy("lang").agg(F.sum("n").alias("total"))), "lang")
               .withColumn("top", F.max(rate).over(Window.partitionBy("gram"))).where(rate >= NEAR_TOP * F.col("top")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    kept = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= GRAMS_KEPT)
    found = [(r["lang"], r["gram"]) for r in kept.select("lang", "gram").toLocalIterator()]
    languages = sorted({name for name, _ in found})
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; the filters hold {MOST_LANGUAGES}")
    return build_filters(languages, iter(found))


def shares(texts: list[bytes], filters: Filters) -> tuple[np.ndarray, np.ndarray]:
    """Corrected share of every text's n-grams in every language, and which texts have a letter."""
    hashes, text, lettered = grams(texts)
    held = np.full(len(hashes), ~np.uint64(0))
    for slots in probes(hashes):
        held &= filters.slots[slots]
    total = np.maximum(np.bincount(text, minlength=len(texts)), 1)
    claimed = np.stack([np.bincount(text, (held >> np.uint64(k)) & np.uint64(1), len(texts)) / total
                        for k in range(len(filters.languages))], axis=1)
    return np.clip((claimed - filters.chance) / (1 - filters.chance), 0, None), lettered


def predict_languages(docs: DataFrame, filters: Filters) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, from its whole text.

    The score is the winner's part of all corrected shares. ``und`` with score 0 stands for a text
    that is null or has no letter, and for all texts if no language was learnt. Equal shares give
    the first language in order. Every input row gives one row, whatever its id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(filters))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Filters(**shared.value)
        names = np.array([*known.languages, UNKNOWN], object)
        for batch, texts in text_groups(batches, 1):
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if len(names) > 1:
                share, lettered = shares(texts, known)
                best = np.where(lettered, share.argmax(axis=1), best)
                score = np.where(lettered, share.max(axis=1) / np.maximum(share.sum(axis=1), 1e-12), 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")
