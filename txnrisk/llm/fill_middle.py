"""Fill-in-the-middle training texts: prefix, middle and suffix of a document change places.

A document is cut into units (a word with the white space before it). It leaves its task in
pieces of many units, keyed by document and by place in the rearranged text. One shuffle with a
sort inside each partition (``repartition`` and ``sortWithinPartitions``, the DataFrame form of
repartitionAndSortWithinPartitions) then brings the pieces of every document in output order, so
texts and digests are built piece by piece and no document is held whole after the cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.words import SPACE

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
PIECE_UNITS = 2048
FACTS = "n long, form string, prefix_chars long, middle_chars long"


class Rates(NamedTuple):
    """Percent of documents that are rearranged, and of those that put the suffix first."""

    rearranged: int = 50
    suffix_first: int = 80


def unit_ends(raw: np.ndarray) -> np.ndarray:
    """Where each unit of a UTF-8 text ends: after every word, and after closing white space."""
    space = SPACE[raw]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(raw)) if len(raw) and space[-1] else ends


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers that depend on seed and id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]


def sections(text: bytes, doc_id: int | None, seed: int, rates: Rates) -> tuple[list, tuple]:
    """([(mark, first unit, last unit), ...] in output order, unit ends) and the document's facts."""
    raw = np.frombuffer(text, np.uint8)
    ends = np.concatenate([[0], unit_ends(raw)])
    n = len(ends) - 1
    first, second, form, order = draws(doc_id, seed)
    if not text or any(mark in text for mark in MARKS) or form % 100 >= rates.rearranged:
        return [(b"", 0, n)], (ends, n, "plain", None, None)
    low, high = sorted((first % (n + 1), second % (n + 1)))
    starts = (raw & 0xC0) != 0x80  # a code point starts at every byte but continuations
    chars = [int(np.count_nonzero(starts[ends[a]:ends[b]])) for a, b in ((0, low), (low, high))]
    prefix, middle, suffix = (PREFIX, 0, low), (MIDDLE, low, high), (SUFFIX, high, n)
    suffix_first = order % 100 < rates.suffix_first
    return ([suffix, prefix, middle] if suffix_first else [prefix, suffix, middle],
            (ends, n, "spm" if suffix_first else "psm", *chars))


def cut_documents(docs: DataFrame, seed: int = 42, rates: Rates = Rates(),
                  piece_units: int = PIECE_UNITS) -> DataFrame:
    """Pieces of the rearranged texts: (row, place, piece) and, on the first one, the facts.

    ``row`` numbers the input rows, so documents that share an id, or have none, stay apart. The
    pieces of a row, joined by ``place``, are its output text. A text that is null, empty or
    holds one of the marks stays as it is (form plain), as do those that the draw leaves out.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("row", pa.int64()), ("place", pa.int64()), ("piece", pa.binary()),
                            ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                            ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])
        for batch in batches:
            out, size = [], 0
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text.encode()
                plan, (ends, *facts) = sections(text, doc_id, seed, rates)
                place = 0
                for mark, first, last in plan:
                    for at in range(first, max(last, first + 1), piece_units):
                        piece = text[ends[at]:ends[min(at + piece_units, last)]]
                        out.append((row, place, mark + piece if at == first else piece,
                                    *((doc_id, *facts) if place == 0 else (None,) * 5)))
                        place += 1
                size += len(text)
                if size > 1 << 23:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)],
                                                     schema=schema)
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)],
                                                 schema=schema)

    return rows.mapInArrow(cut, f"row long, place long, piece binary, doc_id long, {FACTS}")


def in_output_order(pieces: DataFrame) -> DataFrame:
    """All pieces of a document in one partition, in output order."""
    return pieces.repartition("row").sortWithinPartitions("row", "place")


def rearranged_texts(docs: DataFrame, seed: int = 42, rates: Rates = Rates()) -> DataFrame:
    """The texts to train on: (doc_id, n, form, prefix_chars, middle_chars, text)."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                            ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("text", pa.string())])
        current, facts, parts = None, None, []
        for batch in batches:
            done = []
            for row, _, piece, *own in zip(*(c.to_pylist() for c in batch.columns)):
                if row != current:
                    if current is not None:
                        done.append((*facts, b"".join(parts).decode()))
                    current, facts, parts = row, own, []
                parts.append(piece)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)],
                                                 schema=schema)
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in
                                              zip((*facts, b"".join(parts).decode()), schema)], schema=schema)

    return in_output_order(cut_documents(docs, seed, rates)).mapInArrow(join, f"doc_id long, {FACTS}, text string")


def digests(pieces: DataFrame, name: str, restore: bool) -> DataFrame:
    """One pass over sorted pieces: the SHA-256 of every document's joined pieces.

    With ``restore``, pieces go on without their marks and with the place they had in the
    source, which the marks tell, followed by a row that holds the digest. Otherwise one row per
    document comes out.
    """
    names = [f for f in pieces.columns if f != "piece"]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, facts, rank, step = None, None, {}, 0, 0

        def closing() -> dict:
            return {**facts, "row": current, "place": -1, name: digest.hexdigest()}

        for batch in batches:
            done = []
            for found in batch.to_pylist():
                piece = found.pop("piece")
                if found["row"] != current:
                    if current is not None:
                        done.append(closing())
                    current, digest, facts, rank, step = found["row"], hashlib.sha256(), found, 0, 0
                if piece is None:
                    continue
                digest.update(piece)
                if restore:
                    if piece[:3] in MARKS and facts["form"] != "plain":
                        rank, step, piece = (PREFIX, MIDDLE, SUFFIX).index(piece[:3]), 0, piece[3:]
                    done.append({"row": current, "place": rank << 40 | step, "piece": piece})
                    step += 1
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([closing()], schema)

    kinds = {"long": pa.int64(), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [(f, pieces.schema[f].dataType.simpleString()) for f in names]
    fields += [(name, "string")] + ([("piece", "binary")] if restore else [])
    schema = pa.schema([(f, kinds[t]) for f, t in fields])
    return pieces.mapInArrow(stream, ", ".join(f"{f} {t}" for f, t in fields))


def rearranged_digests(docs: DataFrame, seed: int = 42, rates: Rates = Rates()) -> DataFrame:
    """Per document its facts, the SHA-256 of the output and that of the text rebuilt from it.

    One row per input row. The text is rebuilt from output and form alone: marks are read and
    removed, and the pieces sorted back inside their partition, without a second shuffle.
    """
    output = digests(in_output_order(cut_documents(docs, seed, rates)), "output_sha256", restore=True)
    restored = digests(output.sortWithinPartitions("row", "place"), "restored_sha256", restore=False)
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
