"""Token ids, token files and packing against the tokenizers library and plain Python."""

import os
import random
import uuid
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from txnrisk.llm import packing, token_files, tokens
from txnrisk.llm.common import tokenizer_file
from txnrisk.session import ensure_checkpoint_dir

ODD = ["", "  a  b", "a\n\n\nb c \n d", "x<|endoftext|>y <|startoftext|>", " lead", "trail ", "it's don't.'s",
       "12 345,6", "Ünïcode ΣΑΣ İstanbul ß", "a\tb", "é x y", "...,, ''", "日本語 テスト。", "\n a", "word, " * 3000]


def library_ids(name, text):
    return Tokenizer.from_file(tokenizer_file(name)).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_ids_equal_the_library(name):
    with open(tokenizer_file(name), encoding="utf-8") as file:
        encoder = tokens.ChunkEncoder(file.read(), bytes)
    for _ in range(2):  # the second time from memory
        for text, values in zip(ODD, encoder.encode(ODD)):
            assert np.frombuffer(b"".join(values), "<u4").tolist() == library_ids(name, text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_a_word_is_merged_once_however_often_it_occurs(name):
    with open(tokenizer_file(name), encoding="utf-8") as file:
        encoder = tokens.ChunkEncoder(file.read(), bytes)
    merge, merged = encoder.merge, []
    encoder.merge = lambda word: merged.append(word) or merge(word)
    for _ in range(2):
        encoder.encode(["x zebralike zebralike, (zebralike) zebralike.", "y zebralike!\nx"] * 50)
    assert len([word for word in merged if "zebralike" in word]) == 1


def test_added_tokens_made_of_letters_are_found_inside_words():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.add_tokens(["zebra"])
    text = "zebra a zebra, xzebrax\nzebra"
    found = tokens.ChunkEncoder(tokenizer.to_str(), bytes).encode([text])[0]
    assert np.frombuffer(b"".join(found), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_counts_handle_nulls_repeats_and_extra_columns(spark):
    rows = [(k, t, "x") for k, t in enumerate(ODD)] + [(None, "a b", "x"), (1, None, "x"), (2, ODD[2], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = tokens.count_tokens(docs, tokenizer_file("word_bpe_49k.json"), 100).collect()
    expected = [(k, len((t or "").encode()), n, n > 100) for k, t, _ in rows
                for n in [len(library_ids("word_bpe_49k.json", t or ""))]]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_token_files_round_trip_in_id_order(spark):
    rows = [(k, t) for k, t in enumerate(ODD)] + [(None, "a"), (50, None)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    path = f"{ensure_checkpoint_dir(spark)}/files-{uuid.uuid4().hex}"
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"))
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    place = 0
    for row, (doc, text) in zip(found, sorted(rows, key=lambda r: -1 if r[0] is None else r[0])):
        ids = library_ids("byte_bpe_50k.json", text or "") + [0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc, place, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        place += len(ids)


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_range_coder_round_trip(n):
    random_ids = np.random.default_rng(n)
    ids = (random_ids.zipf(1.3, n) % 1000).astype(np.uint32)
    table = token_files.FrequencyTable(np.bincount(ids, minlength=1000))
    assert (token_files.decode_block(token_files.encode_block(ids, table), n, table) == ids).all()


def test_damaged_block_is_noticed(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    path = f"{ensure_checkpoint_dir(spark)}/files-{uuid.uuid4().hex}"
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"))
    bad = spark.read.parquet(f"{path}/blocks").selectExpr("* except (ids_crc32)", "ids_crc32 + 1 as ids_crc32")
    bad.write.parquet(f"{path}-bad/blocks")
    spark.read.parquet(f"{path}/table").write.parquet(f"{path}-bad/table")
    with pytest.raises(Exception, match="damaged block"):
        token_files.read_token_files(spark, f"{path}-bad").collect()


def test_plan_places_everything_without_overflow_and_near_the_bound():
    source = random.Random(3)
    for _ in range(200):
        capacity = source.choice([7, 30, 100])
        counts = {source.randint(1, capacity): source.randint(1, 30) for _ in range(source.randint(0, 12))}
        bins = packing.plan_bins(counts, capacity)
        placed = {}
        for n, items in bins:
            assert sum(length * copies for length, copies in items) <= capacity
            for length, copies in items:
                placed[length] = placed.get(length, 0) + n * copies
        assert placed == counts
        used, total = sum(n for n, _ in bins), sum(k * n for k, n in counts.items())
        assert used <= 1.5 * max(-(-total // capacity), sum(n for k, n in counts.items() if 2 * k > capacity)) + 1


def test_packed_pieces_fill_sequences_without_gaps(spark):
    rows = [(k, bytes(4 * n)) for k, n in enumerate([3, 25, 10, 10, 7, 1, 5, 5, 5, 9, 0])]
    texts = spark.createDataFrame(rows, "doc_id long, ids binary").repartition(3)
    pieces = packing.cut_pieces(texts, 10).withColumnRenamed("start", "offset")
    packed = packing.pack(pieces, 10).collect()
    assert sum(r["length"] for r in packed) == sum(len(ids) // 4 for _, ids in rows)
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 10
    assert len(sequences) <= 9
    assert packing.pack(pieces.limit(0), 10).count() == 0
    assert all(zlib.crc32(r["ids"]) is not None for r in packed)
