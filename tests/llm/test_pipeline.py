"""The stages of the corpus pipeline on rows with odd ids, texts and extra columns."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, pii string, _email int, score string, row int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up texts, labels and one benchmark item.
    source = random.Random(1)
    path = str(tmp_path_factory.mktemp("corpus"))

    def words(n):
        return " ".join("".join(source.choices("abcdefgh", k=source.randint(3, 8))) for _ in range(n)) + "."

    item = words(20)
    good = [words(60) for _ in range(40)]
    bad = ["#### || $$$ " * 20 + str(k) for k in range(40)]
    texts = [(k, t) for k, t in enumerate(good + bad)]
    texts += [(None, good[0]), (None, words(70)), (5, words(80)), (5, words(40) + item + words(40)), (None, None), (None, ""),
              (91, words(50) + " jo.doe@example.org " + words(10))]
    rows = [(d, t, "en", "s", len(t or ""), "keep", 7, "own", 1) for d, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 40), 0) for k in range(80)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, item


def test_stages_decide_by_row(spark, folder):
    path, item = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    texts = [r["text"] for r in docs.collect()]

    good = stages["quality classifier"](spark, docs, path)
    assert good.columns == docs.columns
    kept = [r["text"] for r in good.collect()]
    assert not any("####" in (t or "") for t in kept) and sum("####" not in t for t in kept if t) >= 40

    single = stages["near duplicates"](spark, docs, path).collect()
    found = [r["text"] or "" for r in single]
    assert len(found) == len(set(found)) and {t for t in texts if t and "####" not in t} <= set(found)

    clean = stages["benchmark decontamination"](spark, docs, path)
    left = [r["text"] for r in clean.collect()]
    assert len(left) == len(texts) - 1 and not any(item in (t or "") for t in left)

    masked = stages["personal data"](spark, docs, path)
    assert masked.columns == docs.columns
    changed = [r for r in masked.collect() if r["text"] not in texts]
    assert len(changed) == 1 and "[EMAIL]" in changed[0]["text"] and changed[0]["n_chars"] == len(changed[0]["text"])
    assert {(r["pii"], r["_email"], r["score"], r["row"]) for r in masked.collect()} == {("keep", 7, "own", 1)}


def test_whole_run_and_empty_table(spark, folder, tmp_path):
    path, _ = folder
    assert corpus_pipeline.run(spark, path).count() > 30
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{path}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
