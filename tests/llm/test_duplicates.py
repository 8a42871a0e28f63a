"""Near-duplicates, components and repeated strings against brute force."""

import hashlib
import random

import numpy as np
import xxhash

from txnrisk.llm import repeats, simhash
from txnrisk.llm.components import connected_components

SYLLABLES = ["an", "the", "or", "in", "ka", "lo", "mi", "é"]


def invented(source, words):
    return " ".join("".join(source.choices(SYLLABLES, k=source.randint(1, 4))) for _ in range(words))


def corpus(seed):
    """Made-up texts with exact copies, near copies, shared passages and odd rows."""
    source = random.Random(seed)
    texts = [invented(source, source.randint(1, 120)) for _ in range(40)]
    passage = invented(source, 30)
    texts += [texts[k] for k in range(8)] + [t + " end" for t in texts[8:16]]
    texts += [invented(source, 10) + passage + invented(source, 10) for _ in range(6)]
    texts += ["", None, " \n", "A b", "ab " * 400, "ab " * 300, "x" * 49, "x" * 50, "x" * 120]
    source.shuffle(texts)
    return [(3 * k + 1, t, "extra") for k, t in enumerate(texts)]


def brute_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    rows = corpus(1)
    prints = {doc: brute_fingerprint(text) for doc, text, _ in rows}
    root = {doc: doc for doc in prints}
    for _ in rows:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"))
    assert {tuple(r) for r in found.collect()} == {(d, f"{prints[d]:016x}", root[d]) for d in prints}


def test_every_close_pair_shares_a_block_key(spark):
    source = random.Random(5)
    pairs = []
    for _ in range(200):
        a = source.getrandbits(64)
        b = a
        for bit in source.sample(range(64), 3):
            b ^= 1 << bit
        pairs.append(tuple(int(np.uint64(v).astype(np.int64)) for v in (a, b)))
    df = spark.createDataFrame(pairs, "a long, b long")
    keys = df.select(simhash.block_keys("a", 3, 5).alias("a"), simhash.block_keys("b", 3, 5).alias("b"))
    assert keys.where("not arrays_overlap(a, b)").count() == 0


def test_components_of_chains_hubs_and_loops(spark):
    edges = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 160)] + [(7, 7), (500, 499)]
    found = {r["node"]: r["root"] for r in
             connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 31)}, **{k: 100 for k in range(100, 160)}, 499: 499, 500: 499}


def brute_removal(rows):
    seen, expected = set(), {}
    for doc, text, *_ in sorted(rows):
        raw = (text or "").encode()
        windows = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = np.zeros(len(raw) + 2, int)
        for k, window in enumerate(windows):
            if window in seen:
                gone[k + 1:k + 51] = 1
        seen.update(windows)
        kept = bytes(np.frombuffer(raw, np.uint8)[gone[1:-1] == 0])
        expected[doc] = (len(raw), int(gone.sum()), int((np.diff(gone) == 1).sum()), hashlib.md5(kept).digest())
    return expected


def removal(docs):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.md5(r["kept"]).digest())
            for r in repeats.remove_repeats(docs).collect()}


def test_repeated_strings_equal_brute_force(spark):
    rows = corpus(2)
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(4)
    assert removal(docs) == brute_removal(rows)


def test_rows_without_an_id_of_their_own_are_documents_of_their_own(spark):
    source = random.Random(8)
    line, unlike = invented(source, 30), invented(source, 90)
    rows = [(1, line + "a"), (2, "b" + line), (2, invented(source, 40)), (None, unlike), (None, "c" + line),
            (None, invented(source, 50)), (3, "d" + line + "e"), (3, None), (3, "d" + line + "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted((r["doc_id"] or 9, bytes(r["kept"]).decode()) for r in repeats.remove_repeats(docs).collect())
    assert kept == sorted([(1, line + "a"), (2, "b"), (2, rows[2][1]), (9, unlike), (9, "c"), (9, rows[5][1]),
                           (3, "de"), (3, ""), (3, "de" if len(line) + 2 < 50 else "")])


def test_every_occurrence_goes_when_the_source_is_in_another_partition(spark):
    source = random.Random(4)
    line, between = invented(source, 60), invented(source, 200)
    texts = [invented(source, 20) + line + invented(source, 20), line + between + line + between[:90] + line]
    rows = [(k, t) for k, t in enumerate([*texts, texts[1]])]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), "doc_id long, text string")
    assert removal(docs) == brute_removal(rows)


def test_a_passage_of_many_documents_is_not_merged_at_once(spark, monkeypatch):
    source = random.Random(6)
    passage = invented(source, 12)
    rows = [(k, f"{source.getrandbits(200):x}{passage}{source.getrandbits(200):x}") for k in range(2000)]
    merge_all, most = repeats.repeated_windows, 1 << 14

    def bounded(pieces):
        assert sum(len(p[2]) for p in pieces) <= 2 * most
        return merge_all(pieces)

    monkeypatch.setattr(repeats, "repeated_windows", bounded)
    monkeypatch.setattr(repeats, "MERGE_BYTES", most)
    monkeypatch.setattr(repeats, "HELD_ROWS", 5000)
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), "doc_id long, text string")
    assert removal(docs) == brute_removal(rows)


def test_merged_transforms_sort_by_fifty_characters():
    source = random.Random(9)
    texts = [np.frombuffer("".join(source.choices("ab", k=n)).encode() * 2, np.uint8) for n in (60, 90, 200)]
    orders, signs = zip(*map(repeats.transform, texts))
    place, block = repeats.merge(list(signs))
    strings = [bytes(np.resize(np.roll(t, -k), 50)) for t, order in zip(texts, orders) for k in order]
    merged = [strings[k] for k in place]
    assert merged == sorted(strings)
    assert all((a == b) == (x == y) for a, b, x, y in zip(merged, merged[1:], block, block[1:]))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0


def test_large_values_are_ordered_stably():
    random_signs = np.random.default_rng(5)
    signs = random_signs.integers(0, 2**64, 50, np.uint64)[random_signs.integers(0, 50, 3000)]
    assert (repeats.stable_order(signs) == np.argsort(signs, kind="stable")).all()


def test_rows_are_fully_ordered_where_keys_repeat():
    source = np.random.default_rng(6)
    rows = np.empty(2000, repeats.ROW)
    for name, most in (("key", 1500), ("hash", 3), ("doc", 20), ("start", 9), ("size", 2)):
        rows[name] = source.integers(0, most, len(rows))
    expected = rows[np.lexsort([rows[name] for name in ("start", "doc", "size", "hash", "key")])]
    assert (repeats.first_of_each(rows)[0] == expected).all()
    assert len(repeats.first_of_each(rows[:0])[0]) == 0
