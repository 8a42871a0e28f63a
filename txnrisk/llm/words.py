"""Words of many texts at once, as positions and hashes in one byte buffer."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from txnrisk.llm.common import worker_store

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Scripts without spaces: Thai to Myanmar, Khmer, Kana, Han and their extensions.
UNSPACED = [(0xE00, 0x10A0), (0x1780, 0x1800), (0x3005, 0x3008), (0x3041, 0x3100), (0x31F0, 0x3200),
            (0x3400, 0x4DC0), (0x4E00, 0xA000), (0xA9E0, 0xAA00), (0xAA60, 0xAA80), (0xF900, 0xFB00),
            (0x20000, 0x40000)]
LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
LOWER[65:91] += np.uint64(32)
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


@dataclass
class Words:
    """``data`` holds all texts, each followed by a line break; text k starts at
    ``text_start[k]``. Word j is ``data[start[j]:end[j]]`` in text ``text[j]``, and its hash
    ignores the case of A-Z."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of the base and of its inverse, kept by the worker."""
    held = worker_store("powers")
    if len(held.get("up", ())) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(1 << max(20, n.bit_length()), base, np.uint64)
            steps[0] = 1
            held[name] = np.multiply.accumulate(steps)
    return held["up"], held["down"]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def character_kinds() -> np.ndarray:
    """Per code point 1 for letters, digits and marks, 2 for characters that are a word each, else 0."""
    held = worker_store("characters")
    if "kinds" not in held:
        kinds = np.array([c.isalnum() or unicodedata.category(c)[0] == "M" for c in map(chr, range(0x110000))],
                         np.int8)
        for low, high in UNSPACED:
            kinds[low:high] *= 2
        held["kinds"] = kinds
    return held["kinds"]


def letter_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every run of letters and digits, whatever its case and script."""
    folded = [unicodedata.normalize("NFKC", t.decode()).casefold() for t in texts]
    data = np.frombuffer("\n".join(["", *folded, ""]).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, folded), np.int64, len(folded))
    text_start = 1 + np.cumsum(lengths + 1) - (lengths + 1)
    kind = character_kinds()[data]
    here, after = kind[:-1], kind[1:]
    start = np.flatnonzero((after == 2) | (after == 1) & (here != 1)) + 1
    end = np.flatnonzero((here == 2) | (here == 1) & (after != 1)) + 1
    up, down = powers(len(data) + 1)
    total = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * up[:len(data)])])
    hashes = mixed((total[end] - total[start]) * down[start])
    return hashes, np.searchsorted(text_start, start, "right") - 1


def find_words(texts: list[bytes]) -> Words:
    """Words split at ASCII white space, with a polynomial hash of each from one running sum."""
    buffer = b"\n".join([b"", *texts, b""])  # a break before and after every text
    data = np.frombuffer(buffer, np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text_start = 1 + np.concatenate([[0], np.cumsum(lengths + 1)])[:-1].astype(np.int64)
    edge = np.diff(SPACE[data].view(np.int8))
    start, end = np.flatnonzero(edge == -1) + 1, np.flatnonzero(edge == 1) + 1
    up, down = powers(len(data) + 1)
    total = np.concatenate([[np.uint64(0)], np.cumsum(LOWER[data] * up[:len(data)])])
    hashes = mixed((total[end] - total[start]) * down[start])
    text = np.searchsorted(text_start, start, "right") - 1
    return Words(data, text_start, start, end, text, hashes)


def text_groups(batches: Iterator[pa.RecordBatch], column: int, most: int = 1 << 20) -> \
        Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the record batches holding about ``most`` bytes of text, with the texts."""
    for batch in batches:
        texts = [t.encode() for t in batch.column(column).to_pylist()]
        begin = size = 0
        for k, text in enumerate(texts):
            size += len(text)
            if size >= most or k == len(texts) - 1:
                yield batch.slice(begin, k + 1 - begin), texts[begin:k + 1]
                begin, size = k + 1, 0
