"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir), works on all documents the one before it kept,
and returns documents in the same columns; the last returns the places of the packed
pieces. ``run`` stores every stage's result, so a lost executor or a restart costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import decontamination, packing, personal_data, quality_model, queries, simhash, tokens
from txnrisk.llm.common import read_table, store, tokenizer_file


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number per row, and the name of that column, which no other has.

    Stages decide by row, so documents that share an id, or have none, are told apart. The
    numbers hold as long as ``docs`` reads stored files.
    """
    name = "row"
    while name in docs.columns:
        name = "_" + name
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null texts are judged as empty ones."""
    model = quality_model.train_quality(docs, queries.training_labels(spark, data_dir, "quality"))
    whole = docs.select(F.struct("*").alias("doc"), "text")  # other columns may have any name
    return (quality_model.score_quality(whole, model, ["doc"])
            .where(F.col("score") >= queries.GOOD_QUALITY).select("doc.*"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first stored document of every near-duplicate group, whatever its id.

    Empty and null texts are copies of each other.
    """
    rows, row = numbered(docs)
    groups = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(row))
    return rows.join(others, row, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, exactly or reworded, whatever their id."""
    rows, row = numbered(docs)
    leaks = decontamination.find_items(rows.select(F.col(row).alias("doc_id"), "text"),
                                       read_table(spark, data_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets and bring the length up to date.

    Texts without any, null ones included, stay as they are.
    """
    found = personal_data.find_personal_data(docs.select(F.struct("*").alias("doc"), "text"))
    changed = F.when(F.size("pii") > 0, personal_data.redact(F.col("text"), F.col("pii"))).otherwise(F.col("text"))
    masked = found.select("doc", changed.alias("text"), (F.size("pii") > 0).alias("masked"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("masked"), F.length("text").cast("long"))
           .otherwise(F.col("doc.n_chars")) if "n_chars" in docs.columns else None}
    return masked.select(*[(new[c] if c in new else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the token ids of all documents into pieces and pack them into sequences."""
    texts = tokens.encode_texts(docs, tokenizer_file("word_bpe_49k.json"))
    pieces = (packing.cut_pieces(texts, queries.MAX_TOKENS)
              .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packing.pack(pieces, queries.MAX_TOKENS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
