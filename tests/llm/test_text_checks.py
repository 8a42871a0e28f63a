"""Quality, toxicity, rules, personal data and benchmark items on small made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import decontamination, personal_data, quality_model, quality_rules, toxicity
from txnrisk.llm.queries import held_out
from txnrisk.llm.common import read_table

from tests.conftest import sf_dir


def area(labels, scores):
    ranks = np.argsort(np.argsort(scores)) + 1
    good = labels.sum()
    return (ranks[labels == 1].sum() - good * (good + 1) / 2) / (good * (len(labels) - good))


@pytest.mark.parametrize("name, train, score, least", [
    ("quality", quality_model.train_quality, quality_model.score_quality, 0.95),
    ("toxic", toxicity.train_toxicity, toxicity.score_toxicity, 0.85)])
def test_held_out_accuracy_and_odd_rows(spark, name, train, score, least):
    docs, labels = (read_table(spark, sf_dir("sf0.1"), t) for t in ("documents", "labels"))
    labels = labels.select("doc_id", F.col(name).alias("label"))
    model = train(docs, labels.where(~held_out()))
    test = labels.where(held_out())
    found = score(docs.join(test.select("doc_id"), "doc_id"), model).join(test, "doc_id").select("label", "score").toPandas()
    assert area(found["label"].to_numpy(), found["score"].to_numpy()) > least
    odd = spark.createDataFrame([(1, None, 2), (None, "", 3), (2, "a" * 100_000, None)], "doc_id long, text string, score long")
    values = [r["score"] for r in score(odd, model).collect()]
    assert len(values) == 3 and all(0 <= v <= 1 for v in values)


def test_automaton_finds_terms_within_one_edit():
    automaton = toxicity.TermAutomaton({"rotten": 1.0, "vile": 2.0}, frozenset({"gotten"}))
    for word in ("rotten", "roten", "rottten", "rotken", "otten", "rottenn", "rottne", "ortten"):
        assert automaton.match(word)[0] == "rotten"
    for word in ("gotten", "rot", "rooten1", "vil", "viles", "", "roentt"):
        assert automaton.match(word) is None
    assert automaton.match("vile") == ("vile", 0)


def test_quoted_terms_weigh_less():
    automaton = toxicity.TermAutomaton({"rotten": 3.0})
    direct = toxicity.text_features("you are a rotten thing", automaton, {})
    quoted = toxicity.text_features('they said "rotten" and left', automaton, {})
    assert direct[0] > quoted[0] > 0
    # Misspelt and swapped letters, made up for the test, count by their context too.
    for word in ("roten", "rottne"):
        abuse = toxicity.text_features(f"you are a {word} thing", automaton, {})
        reported = toxicity.text_features(f'they said "{word}" and left', automaton, {})
        assert direct[0] > abuse[0] > reported[0] > 0 and abuse[3] > reported[3] == 0


def one_edit_apart(a: str, b: str) -> bool:
    """Whether two words differ by one letter, or by two neighbours swapped."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        apart = [k for k in range(len(a)) if a[k] != b[k]]
        return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1
                                   and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_automaton_equals_comparison_with_every_term():
    pick = random.Random(5)
    words = ["".join(pick.choices("abc", k=pick.randint(4, 7))) for _ in range(3000)]
    terms = {w: float(k) for k, w in enumerate(dict.fromkeys(words[:40]))}
    automaton = toxicity.TermAutomaton(terms)
    for word in words:
        near = [t for t in terms if len(t) >= toxicity.FUZZY_LENGTH and one_edit_apart(word, t)]
        expected = (word, 0) if word in terms else (max(near, key=terms.get), 1) if near else None
        assert automaton.match(word) == expected


def test_repetition_figures_and_verdicts(spark):
    filler = " ".join(a + b + "n" for a in "abcdefgh" for b in "stuvwxyz")
    rows = [(1, None, "x"), (2, "", "x"), (3, "a b c a b c d", "x"), (4, filler, "x"), (5, "a b c " * 40, "x"),
            (6, "one\none\n \n \ntwo\none", "x"), (7, filler + "#" * 40, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_words string")
    found = {r["doc_id"]: r for r in quality_rules.apply_rules(docs).collect()}
    figures = {d: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
               for d, r in found.items()}
    assert figures[1] == figures[2] == (0, 0, 0, 0, 0)
    assert figures[3] == (7, 7, 0, 0, 6)
    assert figures[5] == (120, 120, 0, 0, 120)
    assert figures[6] == (4, 12, 0, 2, 0)
    assert {d for d, r in found.items() if r["kept"]} == {4}
    assert found[7]["failed_rule"] == "symbols" and found[5]["base_failed"]


def test_rule_order_does_not_change_what_is_kept(spark):
    docs = read_table(spark, sf_dir("sf0.001"), "documents")
    names = list(quality_rules.RULES)
    kept = [{r[0] for r in quality_rules.apply_rules(docs, order=o).where("kept").select("doc_id").collect()}
            for o in (names, names[::-1])]
    assert kept[0] == kept[1]


def test_personal_data_spans_and_masking(spark):
    # Addresses and numbers are made up; the card and account numbers only pass their checksums.
    text = ("é mail a.b@c.de-x.org_y@z.com, ip 10.0.0.255 not 10.0.0.256, card 4111 1111-1111 1111 "
            "not 4111111111111112, call +1 (499) 555-6503, iban GB82 WEST 1234 5698 7654 32, ssn 078-05-1120")
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1" * 200_000), (5, "a" * 200_000)],
                                 "doc_id int, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs)
             .withColumn("masked", personal_data.redact(F.col("text"), F.col("pii"))).collect()}
    spans = [(s["kind"], text[s["start"]:s["end"]]) for s in found[1]["pii"]]
    assert spans == [("email", "a.b@c.de-x.org"), ("email", "_y@z.com"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111-1111 1111"), ("phone", "+1 (499) 555-6503"),
                     ("iban", "GB82 WEST 1234 5698 7654 32"), ("national_id", "078-05-1120")]
    assert found[1]["masked"].startswith("é mail [EMAIL][EMAIL], ip [IP] not 10.0.0.256, card [CARD] not")
    assert all(found[k]["pii"] == [] for k in (2, 3, 4, 5))


def test_benchmark_items_are_found_reworded(spark):
    source = random.Random(4)
    word = lambda: "".join(source.choices("abcdefgh", k=source.randint(3, 7)))
    items = [[word() for _ in range(n)] for n in (15, 30, 50)]
    filler = lambda n: " ".join(word() for _ in range(n))
    changed = [w if k % 9 else word() for k, w in enumerate(items[2])]
    rows = [(k, filler(200)) for k in range(30)]
    rows += [(100 + k, f"{filler(40)} {' '.join(i).upper()}. {filler(90)}") for k, i in enumerate(items)]
    rows += [(200, f"{filler(70)} {' '.join(changed)} {filler(20)}"), (300, None), (None, ""), (301, " ".join(items[0]))]
    benchmark = spark.createDataFrame([(k, " ".join(i), 1) for k, i in enumerate(items)] + [(9, None, 1)],
                                      "item_id int, text string, doc_id int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(docs, benchmark).collect()}
    assert found == {(100, 0), (101, 1), (102, 2), (200, 2), (301, 0)}
    assert decontamination.find_items(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_items(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_are_found_in_any_case_and_script(spark):
    # Made-up items; the documents change their case, their quotes and dashes, and what stands around them.
    items = ["Où l'élève âgé a-t-il été forcé de répéter \"la leçon\" près du théâtre fermé",
             "Die größte Straße führt über schöne Hügel - müde Gäste hören späte Vögel",
             "北京的夏天很热但是冬天非常寒冷而且干燥多风"]
    texts = [items[0].upper(), items[1].upper().replace(" - ", "\u2013"),
             items[0].replace("'", "\u2019").replace('"la leçon"', "\u00abla leçon\u00bb"), f"他说{items[2]}对吗"]
    source = random.Random(8)
    filler = lambda: " ".join("".join(source.choices("abcdefgh", k=5)) for _ in range(60))
    docs = spark.createDataFrame([(k, f"{filler()} {t} {filler()}") for k, t in enumerate([*texts, ""])],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(docs, benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 0), (3, 2)}


def test_long_benchmark_items_are_found(spark):
    source = random.Random(12)
    text = lambda n: " ".join("".join(source.choices("abcdefgh", k=6)) for _ in range(n))
    items = [text(n) for n in (1500, 3000, 40)]
    rows = [(k, text(300)) for k in range(20)] + [(100 + k, f"{text(50)} {i} {text(50)}") for k, i in enumerate(items)]
    found = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(100, 0), (101, 1), (102, 2)}
