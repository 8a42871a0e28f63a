"""Token ids and token counts of whole texts, exactly as the tokenizers library gives them.

Two facts make this cheaper than encoding text by text. Pre-tokens never cross certain
spaces, so a text is the concatenation of its space-separated chunks and a chunk that was
met before needs no work. And most vocabulary strings encode alone as one token, which is
proven once per vocabulary; such words are counted without merging. Only the rest goes
through the library's merge loop, many words per call.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import worker_store

# ASCII punctuation: neither letter, digit nor white space.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# White space of any kind before a space: there, the space need not begin a pre-token.
WIDE_SPACE = r"[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}] "
MAX_REMEMBERED = 600_000
GROUP_BYTES = 16 << 20  # text encoded at a time


def load_tokenizer(spec: str):
    """A tokenizer from its JSON text."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(spec)


def drops_white_space(tokenizer) -> bool:
    """True if white space only separates words and yields no tokens of its own."""
    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return ids(" \n\t") == [] and ids("a b\nc") == ids("a") + ids("b") + ids("c")


def byte_characters() -> str:
    """The character that stands for each byte in a byte-level vocabulary."""
    printed, others = {*range(33, 127), *range(161, 173), *range(174, 256)}, count(256)
    return "".join(chr(b if b in printed else next(others)) for b in range(256))


def one_token_words(spec: str) -> list[str]:
    """Vocabulary strings that, encoded alone, give exactly one token.

    The proof is by encoding every candidate with the library itself.
    """
    from tokenizers import pre_tokenizers

    tokenizer = load_tokenizer(spec)
    suffix = json.loads(spec)["model"].get("end_of_word_suffix") or ""
    alphabet = pre_tokenizers.ByteLevel.alphabet()
    words = sorted({token[:len(token) - len(suffix)] if suffix else token
                    for token in tokenizer.get_vocab() if token.endswith(suffix)})
    words = [w for w in words if w.isascii() and w.isalpha() and set(w) <= set(alphabet)]
    encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return [w for w, e in zip(words, encoded) if len(e.ids) == 1]


class ChunkEncoder:
    """Encodes many texts at once, chunk by chunk, and remembers what each word gave.

    ``value`` turns an id buffer (little-endian unsigned 32-bit) into what is kept: the bytes
    themselves, or their number of ids. Memory is bounded: with ``MAX_REMEMBERED`` words it
    starts anew, and words of the memory before move over when they are met again.
    """

    def __init__(self, spec: str, value: Callable[[bytes], object], known: dict | None = None):
        self.full = load_tokenizer(spec)
        self.merge = self.full.model.tokenize
        self.value = value
        self.dropped = drops_white_space(self.full)
        model = json.loads(spec)
        pre = model.get("pre_tokenizer") or {}
        self.chunked = self.dropped or (pre.get("type") == "ByteLevel" and pre.get("use_regex")
                                        and not pre.get("add_prefix_space")
                                        and not model.get("normalizer"))
        # An added token made of letters could stand inside a word, where merging would miss it.
        self.plain = not any(t["content"].strip().isalpha() for t in model.get("added_tokens") or ())
        self.characters = byte_characters()
        self.known = known or {}
        # Words as they follow a space; a line break stands before those that follow none.
        self.words: dict[str, object] = dict(self.known)
        self.others: dict[str, object] = {}  # any other text, as the full tokenizer has it
        self.older: dict[str, object] = {}

    def encode(self, texts: Iterable[str]) -> list[list]:
        """Per text, the values of its chunks in order."""
        values, code, begin = self.encode_column(pa.array(texts, pa.string()))
        return [[values[c] for c in code[a:b]] for a, b in zip(begin, begin[1:])]

    def encode_column(self, texts: pa.Array) -> tuple[list, np.ndarray, np.ndarray]:
        """Values of the different chunks of all texts, which of them each chunk has, and where
        the chunks of every text begin, with the end of the last.

        Every different chunk is looked up once, however often it occurs.
        """
        if len(self.words) + len(self.others) > MAX_REMEMBERED:
            self.older, self.words, self.others = self.words, dict(self.known), {}
        apart = []  # texts that can't be cut
        if self.dropped:
            texts = pc.replace_substring(texts, "\n", " ")
        else:
            whole = pc.match_substring_regex(texts, WIDE_SPACE if self.chunked else "")
            apart = np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist()
        parts = pc.split_pattern(pc.if_else(whole, "", texts) if apart else texts, " ")
        begin, found = np.array(parts.offsets), parts.values.dictionary_encode()
        code, chunks = np.array(found.indices), found.dictionary.to_numpy(zero_copy_only=False).tolist()
        values = self._after_space(chunks)
        if not self.dropped:
            first, place = np.unique(code[begin[:-1]], return_inverse=True)
            code[begin[:-1]] = len(values) + place
            values += [self._joined(chunks[c], False) for c in first.tolist()]
        for k in apart:
            code[begin[k]] = len(values)
            values.append(self._ids(texts[k].as_py()))
        return values, code, begin

    def _after_space(self, chunks: list[str]) -> list:
        """Values of chunks that follow a space; most are a word with or without end punctuation."""
        recall, others, values = self.words.get, self.others, []
        for chunk in chunks:
            word = chunk.rstrip(PUNCTUATION)
            value = recall(word)
            if value is None:
                value = self._word(word, True)
            if value is None:
                value = self._joined(chunk, True)
            elif len(word) < len(chunk):
                end = chunk[len(word):]
                value = value + (others[end] if end in others else self._other(end))
            values.append(value)
        return values

    def _joined(self, chunk: str, spaced: bool) -> object:
        """The value of a chunk, joined from its pre-tokens if it is made of plain words, end
        punctuation and single line breaks; any other goes to the full tokenizer."""
        values = []
        for n, line in enumerate(chunk.split("\n")):
            word = line.rstrip(PUNCTUATION)
            value = self._word(word, spaced and not n)
            if value is None:
                return self._other(" " + chunk if spaced and not self.dropped else chunk)
            values += [self._other("\n")] * (n > 0) + [value]
            if len(word) < len(line):
                values.append(self._other(line[len(word):]))
        value = values[0]
        for more in values[1:]:
            value = value + more
        return value

    def _word(self, word: str, spaced: bool) -> object:
        """The value of a plain word, None for any other. Plain words need no normalising or
        splitting, so they go straight to the library's merge loop."""
        key = word if spaced else "\n" + word
        value = self.words.get(key)
        if value is None and self.plain and word.isalpha() and (word.isascii() or max(word) <= "\xff"):
            value = self.older.get(key)
            if value is None:
                text = word.lower() if self.dropped else " " + word if spaced else word
                value = self.known.get(text)
            if value is None:
                text = text.encode().decode("latin-1").translate(self.characters)
                value = self.value(array("I", [token.id for token in self.merge(text)]).tobytes())
            self.words[key] = value
        return value

    def _other(self, text: str) -> object:
        if text not in self.others:
            self.others[text] = self._ids(text)
        return self.others[text]

    def _ids(self, text: str) -> object:
        return self.value(array("I", self.full.encode(text, add_special_tokens=False).ids).tobytes())


def encoder_for(spec: str, kind: str, words: list[str] | None = None) -> ChunkEncoder:
    """The worker's encoder for one vocabulary; it keeps what earlier tasks learnt."""
    held = worker_store("encoders")
    key = (hashlib.md5(spec.encode()).hexdigest(), kind)
    if key not in held:
        value = (lambda raw: len(raw) // 4) if kind == "count" else (lambda raw: raw)
        held[key] = ChunkEncoder(spec, value, dict.fromkeys(words or [], 1))
    return held[key]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a few long texts don't fill a worker's memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_batches(batches: Iterator[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``GROUP_BYTES`` of text."""
    for batch in batches:
        lot = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(), dtype=np.int64) // GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(lot)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, and whether the tokens exceed ``limit``.

    One output row per input row, in one narrow pass without a shuffle: (id, n_bytes,
    n_tokens, over_limit). A null text counts as empty: 0 bytes, 0 tokens. A null id is
    kept as null; repeated rows are counted each; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    whole = one_token_words(spec) if drops_white_space(load_tokenizer(spec)) else []
    shared = docs.sparkSession.sparkContext.broadcast((spec, whole))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value[0], "count", shared.value[1])
        for batch in text_batches(batches):
            values, code, begin = encoder.encode_column(batch.column(1))
            total = np.concatenate([[0], np.cumsum(np.array(values, np.int64)[code])])
            counts = total[begin[1:]] - total[begin[:-1]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()),
                 pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def encode_texts(docs: DataFrame, tokenizer_path: str, end_id: int | None = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text as little-endian unsigned 32-bit integers.

    Returns (doc_id, ids binary), one row per input row; ``end_id`` closes each text unless
    None. A null text counts as empty. Ids may be null and rows may repeat.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    end = b"" if end_id is None else array("I", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value, "ids")
        for batch in text_batches(batches):
            values, code, begin = encoder.encode_column(batch.column(1))
            code = np.insert(code, begin[1:], len(values))  # the end id after every text
            ids = pa.array([*values, end], pa.binary()).take(pa.array(code))
            # The chunks' ids stand one after the other, so texts only need other offsets.
            _, offsets, data = ids.buffers()
            begin = np.frombuffer(offsets, np.int32)[begin + np.arange(len(begin))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(begin), data])],
                ["doc_id", "ids"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {id_type}, ids binary")
