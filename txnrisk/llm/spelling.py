"""Spelling variants: words of a corpus that differ by one inserted, deleted or replaced letter.

Two words are one edit apart exactly if their common prefix and common suffix together reach the
longer length less one. Then one of the two reaches half of it, so only words that share their
first or their last half are compared: as blocks of padded code-point matrices, block against
block. Tasks return one summary per word, never pairs.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import store
from txnrisk.llm.tokens import small_batches

# Letters are A-Z, a-z and U+00C0 to U+00FF, one Latin-1 byte each; all else parts words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
SLICE = 1 << 20        # bytes of one text split at once
HELD_WORDS = 1 << 20   # distinct words a task counts before it passes them on
TILE = 64              # rows of one block
TILE_BYTES = 1 << 24   # comparisons held at once
BLOCK = 4096           # most words of one shared half that meet in one task
TASK_ROWS = 30_000     # words compared by one task, on average


def letter_runs(text: str) -> Iterator[list[bytes]]:
    """Lower-cased runs of letters, some at a time, none of them cut."""
    data = text.encode("latin-1", "replace").translate(LETTERS)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + SLICE)
        yield data[at:end if end >= 0 else len(data)].split()
        at = end if end >= 0 else len(data)


def count_text(counts: Counter, text: str, doc_id: object, shortest: int, typo_every: int) -> None:
    """Add the words of one text; of some, chosen by document and word, one letter is lost."""
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for runs in letter_runs(text):
        own = Counter(w for w in runs if len(w) >= shortest)
        for word in own:
            code = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
            if code % typo_every == 0:
                lost = code % len(word)
                counts[word] -= own[word]
                counts[word[:lost] + word[lost + 1:]] += own[word]
        counts.update(own)


def count_words(docs: DataFrame, shortest: int = 6, typo_every: int = 199) -> DataFrame:
    """(word, n) of all words with at least ``shortest`` letters.

    In one of ``typo_every`` pairs of document and word a letter is left out, chosen by a
    checksum of both: typing errors as a corpus has them, with a known origin. Null texts have
    no words; a null id counts as an empty one; repeated rows count each.
    """
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            kept = {w.decode("latin-1"): n for w, n in counts.items() if n and len(w) >= shortest}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(kept), pa.string()),
                                               pa.array(list(kept.values()), pa.int64())], ["word", "n"])

        for batch in small_batches(batches):
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                count_text(counts, text, doc_id, shortest, typo_every)
            if len(counts) > HELD_WORDS:
                yield counted()
        yield counted()

    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shared_halves(words: DataFrame) -> DataFrame:
    """Every word under its first and last half, for partners up to its length and one longer.

    ``most`` is the length of the longer word of a pair; its half is the part compared.
    """
    size = F.length("word")
    halves = [F.struct(most.alias("most"), F.lit(end).alias("end"),
                       F.expr(f"{side}(word, int(floor((length(word) + {extra}) / 2)))").alias("half"))
              for extra, most in ((0, size), (1, size + 1)) for end, side in ((0, "left"), (1, "right"))]
    return words.select("word", "n", F.explode(F.array(*halves)).alias("h")).select("word", "n", "h.*")


def matrices(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points padded on the right and on the left, and lengths. Pads never match."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    width = int(size.max())
    left = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
    right = np.frombuffer(b"".join(w.rjust(width, b"\0") for w in words), np.uint8).reshape(-1, width)[:, ::-1]
    return left, right, size


def common_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of all rows of ``a`` with all of ``b``, block by block."""
    same = np.ones((len(a), a.shape[1], b.shape[1]), bool)
    length = np.zeros(same.shape, np.uint8 if a.shape[2] < 256 else np.int32)
    for k in range(a.shape[2]):
        same &= (a[:, :, None, k] == b[:, None, :, k]) & (a[:, :, None, k] != 0)
        if not same.any():
            break
        length += same
    return length


def tiles(edges: np.ndarray) -> dict[int, list[tuple[int, int, int, int]]]:
    """Block pairs (start, rows, start, rows) of all groups, by padded number of rows."""
    found: dict[int, list] = {}
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
        for a in range(low, high, TILE) if high - low > 1 else ():
            for b in range(a, high, TILE):
                rows = min(TILE, high - a), min(TILE, high - b)
                found.setdefault(1 << (max(rows) - 1).bit_length(), []).append((a, rows[0], b, rows[1]))
    return found


def near_words(table: pa.Table) -> pa.Table:
    """Per word of some groups: near words in them, and the one with the largest n.

    Rows are (word, n, most, end, half, low, high, block). In a group cut into blocks, only words of
    different blocks meet where low < high. A pair that shares both halves counts at the first.
    """
    table = table.sort_by([(c, "ascending") for c in ("most", "end", "half", "low", "high")])
    names = table.column("word").to_pylist()
    n, most, end, low, high, block = (table.column(c).to_numpy() for c in ("n", "most", "end", "low", "high", "block"))
    half = table.column("half").to_pylist()
    key = list(zip(most.tolist(), end.tolist(), half, low.tolist(), high.tolist()))
    edges = np.flatnonzero(np.array([True] + [x != y for x, y in zip(key, key[1:])] + [True]))
    left, right, size = matrices([w.encode("latin-1") for w in names])
    pairs = []
    for rows, blocks in tiles(edges).items():
        step = max(1, TILE_BYTES // (rows * rows))
        for at in range(0, len(blocks), step):
            a, rows_a, b, rows_b = np.array(blocks[at:at + step]).T
            column = np.arange(rows)
            own, other = (np.minimum(s[:, None] + column, len(names) - 1) for s in (a, b))
            first, last = common_start(left[own], left[other]), common_start(right[own], right[other])
            longer = np.maximum(size[own][:, :, None], size[other][:, None, :])
            hit = first.astype(np.int64) + last >= longer - 1
            hit &= longer == most[a][:, None, None]
            hit &= (end[a] == 0)[:, None, None] | (first < (most[a] // 2)[:, None, None])
            hit &= (column < rows_a[:, None])[:, :, None] & (column < rows_b[:, None])[:, None, :]
            hit &= own[:, :, None] < other[:, None, :]
            hit &= (low[a] == high[a])[:, None, None] | (block[own][:, :, None] != block[other][:, None, :])
            tile, x, y = np.nonzero(hit)
            pairs.append(np.stack([own[tile, x], other[tile, y]]))
    x, y = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
    word, near = np.concatenate([x, y]), np.concatenate([y, x])
    rank = np.argsort(np.array(names, object), kind="stable").argsort(kind="stable") if len(word) else near
    order = np.lexsort((rank[near], -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    best = near[first]
    return pa.table({"word": pa.array([names[k] for k in word[first]], pa.string()),
                     "n_near": pa.array(np.diff(np.append(first, len(word))), pa.int64()),
                     "near_n": pa.array(n[best], pa.int64()),
                     "near": pa.array([names[k] for k in best], pa.string())})


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Group words by their likely spelling: (word, form, root, n, n_near, form_n).

    ``words`` holds distinct words and how often each occurs. A word's ``form`` is its most
    frequent near word (ties: the smallest), if that occurs ``times`` as often; ``root`` follows
    forms to the last one. Groups of words with one half in common are dealt out in blocks, so
    none has to fit one task.
    """
    words = store(words.select("word", "n"), "words")
    halves = shared_halves(words)
    crowded = (halves.groupBy("most", "end", "half").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
               .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")).drop("size"))
    dealt = (halves.join(crowded, ["most", "end", "half"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    tasks = words.count() * 4 // TASK_ROWS + 1
    found = (dealt.select("word", "n", "most", "end", "half", "low", "high", "block",
                          F.pmod(F.xxhash64("most", "end", "half", "low", "high"), F.lit(tasks)).alias("task"))
             .groupBy("task").applyInArrow(lambda t: near_words(t.drop(["task"])),
                                           "word string, n_near long, near_n long, near string"))
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    likely = -F.col("best.less") >= times * F.col("n")
    formed = store(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("best.near")).alias("form"),
        F.when(likely, -F.col("best.less")).alias("form_n")), "forms")
    return formed.join(last_forms(formed, times), "word", "left").select(
        "word", "form", F.coalesce("root", "form", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(formed: DataFrame, times: int) -> DataFrame:
    """(word, root) of every word with a form. Each step doubles the distance looked ahead.

    Every form is ``times`` as frequent as its word, which bounds the number of steps.
    """
    top = formed.agg(F.max("n")).first()[0] or 1
    chain = int(np.log(top) / np.log(times)) + 1 if times > 1 else 64
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for step in range(max(1, chain.bit_length())):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                      f"roots-{step}")
    return roots
