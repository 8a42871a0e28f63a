"""Documents that contain benchmark items, by latent semantic retrieval.

Texts are read as term sequences over the words of the benchmark. One pass over the corpus
gives document frequencies and a random sketch of the TF-IDF passages; its singular vectors
span the latent space. Passages close to an item there are candidates, and two checks on
the words themselves decide: a long common subsequence, which survives inserted, dropped
and replaced words, and the item's rarest words, which carry its answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import store
from txnrisk.llm.words import letter_words, text_groups

RANK = 256
STEP = 16          # words between passage starts
PASSAGE = 2        # steps per passage
LEAST_COSINE = 0.25
LEAST_COMMON = 0.75   # share of the item's words in the common subsequence
LEAST_ANSWER = 0.5    # share of the item's rarest words that must be present; replaced words are rare too
MOST_ITEM_BYTES = 256 << 20
ITEMS_AT_ONCE = 1024  # items compared with a group of texts at a time


def read_items(benchmark: DataFrame) -> tuple[list, list[np.ndarray], np.ndarray]:
    """(ids, term sequences, sorted word hashes) of the benchmark.

    The benchmark is a given query set and is held by every task, so its size is checked.
    """
    rows = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_ITEM_BYTES:
        raise ValueError("benchmark too large to search at once; pass it in parts")
    items = rows.collect()
    hashes, text = letter_words([r["text"].encode() for r in items])
    vocabulary = np.unique(hashes)
    terms = np.searchsorted(vocabulary, hashes).astype(np.int32) + 1
    first = np.searchsorted(text, np.arange(len(items) + 1))
    return [r["item_id"] for r in items], [terms[a:b] for a, b in zip(first, first[1:])], vocabulary


def term_sequences(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, terms): per word its number in the vocabulary, from 1, or 0 for others."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch, texts in text_groups(batches, 1):
            hashes, text = letter_words(texts)
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            terms = np.where(known[at] == hashes, at + 1, 0).astype(np.int32) if len(known) \
                else np.zeros(len(hashes), np.int32)
            first = np.searchsorted(text, np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([terms[a:b].tobytes() for a, b in zip(first, first[1:])],
                                           pa.binary())], ["doc_id", "terms"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(number, "doc_id long, terms binary")


def steps_of(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(known terms, their step, first step of each document, document of each step)."""
    lengths = np.array([len(t) // 4 for t in terms], np.int64)
    counts = np.maximum(1, -(-lengths // STEP))
    first = np.concatenate([[0], np.cumsum(counts)])
    words = np.frombuffer(b"".join(terms), np.int32)
    doc = np.repeat(np.arange(len(terms)), lengths)
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    known = np.flatnonzero(words)
    return words[known] - 1, (first[doc] + place // STEP)[known], first, np.repeat(np.arange(len(terms)), counts)


def latent_space(sequences: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(inverse document frequencies, term vectors) from one pass over the whole corpus.

    Every passage is added with a random sign to one of ``RANK`` columns, which is a random
    projection of the term-by-passage matrix; weighting its rows by idf and taking singular
    vectors gives the latent space. Tasks send ``size`` rows each, summed per term before
    the final matrix, whose size depends on the benchmark alone, is fetched.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        random = np.random.default_rng(TaskContext.get().partitionId())
        total, texts = np.zeros((size, RANK + 1)), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                terms = batch.column(0).slice(at, 500).to_pylist()
                words, step, _, doc = steps_of(terms)
                side = random.integers(0, RANK, len(doc))
                sign = random.choice([-1.0, 1.0], len(doc))
                total[:, 1:] += np.bincount(words * RANK + side[step], sign[step], size * RANK).reshape(size, RANK)
                total[:, 0] += np.bincount(np.unique(doc[step] * size + words) % size, minlength=size)
                texts += len(terms)
        own = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(own, -1)),
             pa.array([row.tobytes() for row in total[own]] + [np.full(RANK + 1, texts, float).tobytes()],
                      pa.binary())], ["term", "row"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for term, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[term] = sums.get(term, 0.0) + np.frombuffer(row)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()),
                                          pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["term", "row"])

    matrix, texts = np.zeros((size, RANK + 1)), 0.0
    for term, row in (sequences.select("terms").mapInArrow(sketch, "term long, row binary")
                      .repartition("term").mapInArrow(add, "term long, row binary").collect()):
        if term < 0:
            texts = np.frombuffer(row)[0]
        else:
            matrix[term] = np.frombuffer(row)
    idf = np.log((texts + 1) / (matrix[:, 0] + 1)) + 0.1
    left, strength, _ = np.linalg.svd(matrix[:, 1:] * idf[:, None], full_matrices=False)
    kept = strength > 1e-9 * max(strength.max(initial=0), 1e-9)
    return idf, (left[:, kept] / np.sqrt(strength[kept] / strength.max(initial=1e-9))).astype(np.float32)


def common_length(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, one machine step per word of the text."""
    places: dict[int, int] = {}
    for k, term in enumerate(item.tolist()):
        places[term] = places.get(term, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for term in words.tolist():
        hit = row & places.get(term, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, common, answer) for every item found in a document.

    ``docs`` has (doc_id, text), ``benchmark`` (item_id, text). Every passage of every whole
    text is compared with every item. ``common`` is the share of the item's words in the
    common subsequence within a stretch of half again its length, ``answer`` the share of
    its rarest quarter of words found there. An item without words is never found; null
    texts count as empty; null ids stay null; a row per document row and item.
    """
    ids, items, vocabulary = read_items(benchmark)
    sequences = store(term_sequences(docs, vocabulary), "terms")
    idf, vectors = latent_space(sequences, len(vocabulary))
    weighted = vectors * idf[:, None].astype(np.float32)
    # Long items are compared in parts, as a passage is far from a whole much longer than itself.
    parts = [np.array_split(t, max(1, len(t) // (PASSAGE * STEP))) for t in items]
    part_start = np.cumsum([0, *map(len, parts)])[:-1]
    queries = np.stack([weighted[p - 1].sum(axis=0) for own in parts for p in own]) if items \
        else np.zeros((0, vectors.shape[1]), np.float32)
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
    rarest = [set((t[np.argsort(-idf[t - 1], kind="stable")[:-(-len(t) // 4)]]).tolist()) for t in items]
    # Items by their rare words: those of word w are rare_item[rare_first[w]:rare_first[w + 1]].
    rare = np.array(sorted((w - 1, k) for k, own in enumerate(rarest) for w in own), np.int64).reshape(-1, 2)
    rare_first, rare_item = np.searchsorted(rare[:, 0], np.arange(len(vocabulary) + 1)), rare[:, 1]
    reach = np.array([-(-len(t) // STEP) for t in items], np.int64)
    needed = LEAST_ANSWER * np.array(list(map(len, rarest)))
    shared = docs.sparkSession.sparkContext.broadcast(
        (items, rarest, weighted, queries, np.append(part_start, len(queries)), rare_first, rare_item, reach, needed))

    def check(item: np.ndarray, rare: set[int], words: np.ndarray, start: int) -> tuple[float, float]:
        reach, best = len(item) + len(item) // 2 + 2, (0.0, 0.0)
        low = max(0, start - len(item))
        high = min(len(words), start + PASSAGE * STEP + len(item))
        if len(rare.intersection(words[low:high].tolist())) < LEAST_ANSWER * len(rare):
            return best
        for a in range(low, max(low + 1, high - len(item) + 1), max(1, len(item) // 4)):
            part = words[a:min(a + reach, high)]
            answer = len(rare.intersection(part.tolist())) / len(rare)
            if answer >= LEAST_ANSWER:
                best = max(best, (common_length(item, part) / len(item), answer))
        return best

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, rarest, weighted, queries, part_start, rare_first, rare_item, reach, needed = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                terms = part.column(1).to_pylist()
                words, step, first, doc = steps_of(terms)
                place = np.zeros((len(doc) + 1, weighted.shape[1]), np.float32)
                nth = np.arange(len(step)) - np.searchsorted(step, step)
                for k in range(int(nth.max(initial=-1)) + 1):  # the k-th known word of every step
                    own = nth == k
                    place[step[own]] += weighted[words[own]]
                passage = place[:-1].copy()
                same = np.append(doc[1:] == doc[:-1], False)
                passage[same] += place[1:][same]
                passage /= np.maximum(np.linalg.norm(passage, axis=1, keepdims=True), 1e-9)
                # Every occurrence of a rare word, once for each item it belongs to.
                times = rare_first[words + 1] - rare_first[words]
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                rare_step, rare_of = np.repeat(step, times), rare_item[np.repeat(rare_first[words], times) + nth]
                found: dict[tuple[int, int], tuple[float, float, float]] = {}
                for low in range(0, len(items), ITEMS_AT_ONCE):
                    high = min(low + ITEMS_AT_ONCE, len(items))
                    own = (rare_of >= low) & (rare_of < high)
                    seen = np.bincount(rare_step[own] * (high - low) + rare_of[own] - low, minlength=len(doc) * (high - low))
                    seen = np.concatenate([np.zeros((1, high - low), np.int64), np.cumsum(seen.reshape(len(doc), -1), axis=0)])
                    close = passage @ queries[part_start[low]:part_start[high]].T
                    if part_start[high] - part_start[low] > high - low:
                        close = np.maximum.reduceat(close, part_start[low:high] - part_start[low], axis=1)
                    row, item = np.nonzero(close >= LEAST_COSINE)
                    cosine, item = close[row, item], item + low
                    # Texts without enough of an item's rare words nearby can't hold it.
                    begin = np.maximum(first[doc[row]], row - reach[item])
                    end = np.minimum(first[doc[row] + 1], row + PASSAGE + reach[item])
                    likely = np.flatnonzero(seen[end, item - low] - seen[begin, item - low] >= needed[item])
                    for k in likely.tolist():
                        d, i = int(doc[row[k]]), int(item[k])
                        if found.get((d, i), (0.0,))[0] == 1.0:
                            continue
                        common, answer = check(items[i], rarest[i], np.frombuffer(terms[d], np.int32),
                                               int(row[k] - first[d]) * STEP)
                        if common >= LEAST_COMMON:
                            found[d, i] = max(found.get((d, i), (0.0, 0.0, 0.0)), (common, answer, float(cosine[k])))
                keys = list(found)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array([k[0] for k in keys], pa.int64())),
                     pa.array([int(k[1]) for k in keys], pa.int32()),
                     *(pa.array([found[k][n] for k in keys], pa.float64()) for n in (2, 0, 1))],
                    ["doc_id", "item", "cosine", "common", "answer"])

    names = docs.sparkSession.createDataFrame(
        [(n, i) for n, i in enumerate(ids)], f"item int, item_id {benchmark.schema['item_id'].dataType.simpleString()}")
    return (sequences.mapInArrow(search, "doc_id long, item int, cosine double, common double, answer double")
            .join(F.broadcast(names), "item").select("doc_id", "item_id", "cosine", "common", "answer"))
