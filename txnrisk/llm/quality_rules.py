"""Text quality rules as a short-circuit cascade, in built-in column functions only.

Every rule has a cost and a share of texts it rejects. Both are measured on a bounded
sample, and the rules run in order of rejections per cost, each only on texts that passed
the ones before. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import store

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 1_000
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of words inside repeated windows of three


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def count_of(text: Column, characters: str) -> Column:
    """Number of characters of a regular expression class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r\x0b\x0c")) != "")


def repeated_words(hashes: Column) -> Column:
    """Words covered by a three-word window that occurs more than once, given the window
    hashes in text order: equal windows become neighbours in one sort."""
    def starts(ordered: Column) -> Column:
        last = F.size(ordered) - 1
        return F.sort_array(F.filter(F.transform(ordered, lambda e, k: F.when(
            (k > 0) & (F.get(ordered, k - 1)["h"] == e["h"])
            | (k < last) & (F.get(ordered, k + 1)["h"] == e["h"]), e["k"])), lambda k: k.isNotNull()))

    def covered(found: Column) -> Column:
        return F.aggregate(found, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
                           lambda a, k: F.struct((a["n"] + F.least(F.lit(3), k - a["last"])).alias("n"),
                                                 k.alias("last")), lambda a: a["n"])

    def bound(value: Column, body: Callable[[Column], Column]) -> Column:
        """Name an intermediate array so that it is computed once."""
        return F.get(F.transform(F.array(value), body), F.lit(0))

    ordered = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
    none = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(none, F.lit(0).cast("long")).otherwise(bound(ordered, lambda o: bound(starts(o), covered)))


def measure(docs: DataFrame) -> DataFrame:
    """Add word and repetition figures of the whole ``text`` in one narrow pass.

    Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words. A null text counts
    as empty and gives zeros; input columns with these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    with_words = docs.withColumn("_words", words_of(text))
    size = F.size("_words")
    windows = F.when(size >= 3, F.transform(
        F.sequence(F.lit(0), F.greatest(size - 3, F.lit(0))),
        lambda k: F.xxhash64(F.get("_words", k), F.get("_words", k + 1), F.get("_words", k + 2))))
    lines = lines_with_words(text)
    return (with_words
            .withColumn("_windows", F.coalesce(windows, F.array().cast("array<bigint>")))
            .withColumn("_lines", lines)
            .withColumns({
                "n_words": size.cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": count_of(text, SYMBOLS),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words(F.col("_windows"))})
            .drop("_words", "_windows", "_lines"))


#: Rejecting conditions on a text; a rule sees only texts that earlier rules let pass.
RULES: dict[str, Callable[[Column], Column]] = {
    "symbols": lambda t: count_of(t, SYMBOLS) * 20 > F.length(t),
    "shouting": lambda t: count_of(t, r"\p{Lu}") * 2 > count_of(t, r"\p{L}"),
    "exclamations": lambda t: count_of(t, "!") * 25 > F.length(t),
    "repeated_lines": lambda t: ((F.size(lines_with_words(t)) - F.size(F.array_distinct(lines_with_words(t)))) * 2
                                 > F.size(lines_with_words(t))),
    "word_length": lambda t: F.length(F.regexp_replace(t, SPACE, "")) > 25 * F.size(F.split(F.btrim(t), SPACE)),
    "no_letters": lambda t: count_of(t, r"\p{L}") * 2 < F.length(F.regexp_replace(t, SPACE, "")),
}


def order_rules(docs: DataFrame, rules: dict[str, Callable[[Column], Column]] = RULES,
                rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second, measured on at most ``rows`` texts."""
    sample = store(docs.select(F.coalesce("text", F.lit("")).alias("text")).limit(rows), "rule-sample")
    sample.agg(F.sum(F.length("text"))).collect()  # the first read also warms up
    rates = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.sum(rule(F.col("text")).cast("int"))).first()[0] or 0
        rates[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: (-rates[name], name))


def apply_rules(docs: DataFrame, rules: dict[str, Callable[[Column], Column]] = RULES,
                order: list[str] | None = None) -> DataFrame:
    """Measure every text and add base_failed, failed_rule and kept.

    A text fails the base if it has under 50 words or more than half of them in repeated
    three-word windows; the cascade then looks at the rest. ``failed_rule`` is the first
    rule that rejected it. An empty table gives an empty result; all other input columns
    stay.
    """
    order = order or order_rules(docs, rules)
    text = F.coalesce(F.col("text"), F.lit(""))
    base = ((F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    cascade = F.when(F.col("base_failed"), "base")
    for name in order:
        cascade = cascade.when(rules[name](text), name)
    return (measure(docs).withColumn("base_failed", base)
            .withColumn("failed_rule", cascade)
            .withColumn("kept", F.col("failed_rule").isNull()))
