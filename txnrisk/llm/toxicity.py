"""Toxic language: a learnt lexicon, misspellings of its terms, and their context.

Terms are words that labelled toxic texts share and other texts don't. A Levenshtein
automaton runs over the trie of all terms, so one walk along a word finds every term within
one edit: a letter missing, added or wrong, or two neighbours swapped. Around each hit, misspelt
or not, a window of words tells abuse from quotation, and a logistic model turns the hits of a
text into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import store, worker_store

TRAIN_ROWS = 20_000     # most labelled rows that lexicon and weights are learnt from
LEAST_TEXTS = 3         # toxic texts a term must occur in
LEAST_SHARE = 0.9       # share of a term's texts that must be toxic
MOST_TERMS = 5_000
FUZZY_LENGTH = 5        # shorter terms must match exactly
MISSPELT_WEIGHT = 0.6   # of a term that is only nearly matched
WINDOW = 8
MAX_REMEMBERED = 1_000_000
QUOTE_MARKS = set("\"“”„«»‘’")
# Words that report what somebody else said, in the languages of the corpus.
REPORTING = {"said", "says", "wrote", "called", "quoted", "quote", "reported", "shouted", "word",
             "dit", "écrit", "appelé", "sagte", "schrieb", "nannte", "dijo", "escribió", "llamó"}
# Words that address the reader.
ADDRESS = {"you", "your", "you're", "tu", "vous", "votre", "du", "ihr", "dein", "usted", "eres"}
WORD = re.compile(r"[^\W\d_]+")


class TermAutomaton:
    """Accepts every word within one edit of a term, built state by state as words need it."""

    def __init__(self, terms: dict[str, float], ordinary: frozenset[str] = frozenset()):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.term):
                    self.children.append({})
                    self.term.append(None)
            self.term[node] = term
        self.terms, self.ordinary = terms, ordinary
        # A state maps (node, held letter) to edits. A held letter came too early: the node's
        # next letter must follow it for the two to count as swapped.
        self.states: list[dict[tuple[int, str], int]] = []
        self.numbers: dict[tuple, int] = {}
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, ""): 0})

    def _state(self, nodes: dict[tuple[int, str], int]) -> int:
        for (node, _), edits in list(nodes.items()):  # letters missing from the word
            if edits == 0:
                for child in self.children[node].values():
                    nodes.setdefault((child, ""), 1)
        key = tuple(sorted(nodes.items()))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(nodes)
            self.steps.append({})
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[tuple[int, str], int] = {}
        for (node, held), edits in self.states[state].items():
            child = self.children[node].get(letter)
            if held:
                if child is not None and held in self.children[child]:
                    after.setdefault((self.children[child][held], ""), 1)
                continue
            if child is not None:
                after[child, ""] = min(edits, after.get((child, ""), 1))
            if edits == 0:
                after.setdefault((node, ""), 1)                 # a letter too many
                for other in self.children[node].values():     # a wrong letter
                    after.setdefault((other, ""), 1)
                    if letter in self.children[other]:          # perhaps a swap
                        after[node, letter] = 1
        self.steps[state][letter] = found = self._state(after) if after else -1
        return found

    def match(self, word: str) -> tuple[str, int] | None:
        """The best term for a word and the edits it took, or None."""
        if word in self.terms:
            return word, 0
        state = self.start
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0:
                return None
        if word in self.ordinary:
            return None
        near = [self.term[n] for n, held in self.states[state]
                if not held and self.term[n] and len(self.term[n]) >= FUZZY_LENGTH]
        return (max(near, key=lambda t: (self.terms[t], t)), 1) if near else None


FEATURES = 6


def text_features(text: str, automaton: TermAutomaton, memory: dict[str, object]) -> list[float]:
    """Evidence in one text: strength and number of abusive, misspelt and quoted hits.

    A misspelt hit is judged by its context like any other, at a lower weight.
    """
    chunks = text.lower().split()
    recalled = list(map(memory.get, chunks))
    if None in recalled:
        for k, (chunk, value) in enumerate(zip(chunks, recalled)):
            if value is None:
                hits = [h for h in map(automaton.match, WORD.findall(chunk)) if h]
                memory[chunk] = recalled[k] = min(hits, key=lambda h: h[1]) if hits else False
    direct = misspelt = quoted = weight = best = 0.0
    if any(recalled):
        for k, hit in enumerate(recalled):
            if not hit:
                continue
            window = chunks[max(0, k - WINDOW):k + WINDOW + 1]
            near = " ".join(chunks[max(0, k - 3):k + 4])
            reported = (sum(near.count(m) for m in QUOTE_MARKS) >= 2 or not REPORTING.isdisjoint(window))
            strength = automaton.terms[hit[0]] * (0.3 if reported else 1.0)
            strength *= 1.3 if not ADDRESS.isdisjoint(window) else 1.0
            if hit[1]:
                strength *= MISSPELT_WEIGHT
                misspelt += not reported
            else:
                direct += not reported
            quoted += reported
            weight += strength
            best = max(best, strength)
    return [best, np.log1p(weight), np.log1p(direct), np.log1p(misspelt), np.log1p(quoted),
            1000 * misspelt / (len(chunks) + 50) / 10]


def learn_terms(rows: DataFrame) -> tuple[dict[str, float], frozenset[str]]:
    """Terms with their log-odds, and ordinary words that only look like terms.

    Words are counted once per text in a distributed aggregate; what returns to the caller
    is at most ``MOST_TERMS`` terms and the ordinary words within one edit of them.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    counts = store(rows.select("label", F.explode(words).alias("word")).where(F.length("word") >= 3)
                   .groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")), "words")
    sizes = rows.agg(F.sum("label"), F.count("*")).first()
    toxic, other = (sizes[0] or 0) + 1, sizes[1] - (sizes[0] or 0) + 1
    chosen = (counts.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= LEAST_SHARE * F.col("texts")))
              .orderBy(F.desc("toxic"), "word").limit(MOST_TERMS).collect())
    terms = {r["word"]: float(np.log((r["toxic"] + 0.5) / toxic) - np.log((r["texts"] - r["toxic"] + 0.5) / other))
             for r in chosen}
    shared = rows.sparkSession.sparkContext.broadcast(terms)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w in batch.column(0).to_pylist() if (automaton.match(w) or ("", 0))[1]],
                          pa.string())], ["word"])

    clean = counts.where((F.col("texts") >= 2) & (F.col("toxic") < LEAST_SHARE * F.col("texts"))).select("word")
    return terms, frozenset(r[0] for r in clean.mapInArrow(close, "word string").collect())


def fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic weights and bias by Newton steps with a small ridge."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], 0.5)
    ridge[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        weights -= np.linalg.solve(hessian, x.T @ (p - labels) + ridge * weights)
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = TRAIN_ROWS) -> dict:
    """Learn terms and weights from (doc_id, text) and (doc_id, label 0 or 1).

    At most ``most_rows`` labelled rows, picked by a hash of the id, are used: three
    quarters teach the terms, the rest the weights, so the weights see terms as they do on
    new texts. Rows with nulls are ignored; without labels every score is 0.5.
    """
    picked = (labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows))
    rows = store(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                 .join(F.broadcast(picked), "doc_id")
                 .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))), "labelled")
    terms, ordinary = learn_terms(rows.where("part > 0"))
    shared = docs.sparkSession.sparkContext.broadcast((terms, ordinary))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, memory = TermAutomaton(*shared.value), {}
        for batch in batches:
            found = [text_features(t, automaton, memory) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)],
                                             ["features", "label"])

    found = (rows.where("part = 0").select("text", "label")
             .mapInArrow(extract, "features array<double>, label int").collect())
    weights = fit_weights(np.array([r["features"] for r in found]).reshape(-1, FEATURES),
                          np.array([r["label"] for r in found], float))
    return {"terms": terms, "ordinary": ordinary, "weights": weights}


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """(doc_id, score 0 to 1) of every whole text; a null text counts as empty.

    One narrow pass. The broadcast model is bounded by the number of terms. Ids may be null
    or repeat, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        automaton = TermAutomaton(model["terms"], model["ordinary"])
        held = worker_store("toxic-chunks")
        if held.get("model") != model["terms"]:  # another model's findings don't apply
            held.update(model=model["terms"], memory={})
        for batch in batches:
            if len(held["memory"]) > MAX_REMEMBERED:
                held["memory"] = {}
            x = np.array([text_features(t, automaton, held["memory"]) for t in batch.column(1).to_pylist()])
            odds = x.reshape(-1, FEATURES) @ model["weights"][:-1] + model["weights"][-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], ["doc_id", "score"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")
