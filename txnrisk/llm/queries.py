"""The corpus jobs over a folder of tables, each a function (spark, data_dir) -> DataFrame.

Every job reads the whole ``documents`` table and applies one operator with its production
settings; the columns returned are digests of what the operator itself yields.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import (decontamination, fill_middle, language, packing, personal_data, quality_model, quality_rules,
                         repeats, simhash, spelling, token_files, tokens, toxicity)
from txnrisk.llm.common import read_table, tokenizer_file
from txnrisk.session import ensure_checkpoint_dir

MAX_TOKENS = 2048
GOOD_QUALITY = 0.3


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed the sequence length."""
    return tokens.count_tokens(read_table(spark, data_dir, "documents"),
                               tokenizer_file("word_bpe_49k.json"), MAX_TOKENS)


def compressed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as compressed files and describe every document from them."""
    path = f"{ensure_checkpoint_dir(spark)}/corpus/token-files-{uuid.uuid4().hex[:12]}"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  tokenizer_file("byte_bpe_50k.json"))
    return (token_files.read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    texts = tokens.encode_texts(read_table(spark, data_dir, "documents"),
                                tokenizer_file("word_bpe_49k.json"))
    pieces = (packing.cut_pieces(texts, MAX_TOKENS)
              .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packing.pack(pieces, MAX_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def held_out() -> F.Column:
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """(doc_id, label) of one label column without the held-out documents."""
    return (read_table(spark, data_dir, "labels").where(~held_out())
            .select("doc_id", F.col(name).alias("label")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by the factorisation machine; 0.3 and more counts as good."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_model.train_quality(docs, training_labels(spark, data_dir, "quality"))
    return (quality_model.score_quality(docs, model, ["doc_id"])
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; 0.5 and more counts as toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition figures of every document and the verdict of the quality rules."""
    return (quality_rules.apply_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "failed_rule"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, and where it stands."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = personal_data.of_kinds("pii", personal_data.BASE_KINDS)
    counts = [F.size(personal_data.of_kinds("pii", [kind])).cast("long").alias(f"n_{kind}")
              for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
                        personal_data.listed(F.col("pii")).alias("spans"))


def benchmark_items_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, exactly or reworded."""
    return decontamination.find_items(read_table(spark, data_dir, "documents"),
                                      read_table(spark, data_dir, "benchmark"))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that came before."""
    return (repeats.remove_repeats(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of the
    output and of the text rebuilt from it."""
    return fill_middle.rearranged_digests(read_table(spark, data_dir, "documents"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of at least six letters that occur five times or more, with their likely spelling."""
    words = spelling.count_words(read_table(spark, data_dir, "documents"))
    return spelling.spelling_variants(words.where("n >= 5")).select("word", "form", "root", "n", "n_near", "form_n")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    filters = language.train_languages(docs, docs.where(~held_out()).select("doc_id", "lang"))
    return (language.predict_languages(docs, filters)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
