"""Personal data in texts: patterns, checksums and context, in built-in functions only.

Regular expressions propose spans, validators (number ranges, the Luhn sum, the mod-97 sum)
confirm them, and words shortly before a span raise its score. Patterns start only where a
run of their first characters starts and take such runs whole, so the time per text grows
with its length and not with the square of a run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
LEAST_SCORE = 0.5
CONTEXT = 40  # characters before a span that are searched for context words


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid_ip(value: Column) -> Column:
    """Four parts of at most 255 each; leading zeros don't count."""
    return F.forall(F.split(value, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (
        F.coalesce(F.ltrim(p, F.lit("0")).try_cast("int"), F.lit(0)) <= 255))


def valid_luhn(value: Column) -> Column:
    """12 to 19 digits whose Luhn sum ends in 0."""
    backwards = F.reverse(digits(value))
    total = F.aggregate(F.split(backwards, ""), F.struct(F.lit(0).alias("sum"), F.lit(1).alias("times")),
                        lambda a, d: F.struct((a["sum"] + F.when(d == "", 0).otherwise(
                            (F.coalesce(d.try_cast("int"), F.lit(0)) * a["times"]) % 10
                            + F.floor(F.coalesce(d.try_cast("int"), F.lit(0)) * a["times"] / 10)).cast("int")
                                               ).alias("sum"), (3 - a["times"]).alias("times")),
                        lambda a: a["sum"] % 10 == 0)
    return F.when(F.length(backwards).between(12, 19), total).otherwise(False)


def valid_phone(value: Column) -> Column:
    return F.length(digits(value)).between(9, 15)


def valid_mod97(value: Column) -> Column:
    """The account number, first four characters moved to its end and letters read as 10 to
    35, leaves 1 when divided by 97."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    return F.aggregate(moved, F.lit(0), lambda left, c: F.when(c == "", left).when(
        c.between("0", "9"), (left * 10 + F.coalesce(c.try_cast("int"), F.lit(0))) % 97).otherwise(
        (left * 100 + F.ascii(c) - 55) % 97)) == 1


#: kind: (pattern, cheap test of a text, validator, score, context words, score with them)
KINDS: dict[str, tuple[str, Callable[[Column], Column], Callable[[Column], Column], float, str, float]] = {
    "email": (EMAIL, lambda t: F.contains(t, F.lit("@")), lambda v: F.lit(True), 0.9, "mail|contact|write", 1.0),
    "ip": (IP, lambda t: t.rlike(r"[0-9]\.[0-9]"), valid_ip, 0.6, "ip|server|host|address", 0.9),
    "card": (CARD, lambda t: t.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), valid_luhn, 0.8, "card|visa|credit|pay", 1.0),
    "phone": (PHONE, lambda t: F.contains(t, F.lit("+")), valid_phone, 0.7, "call|phone|tel|mobile", 1.0),
    "iban": (IBAN, lambda t: t.rlike(r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]"), valid_mod97, 0.8, "iban|account|bank", 1.0),
    "national_id": (NATIONAL_ID, lambda t: t.rlike("[0-9]-[0-9]{2}-[0-9]"), lambda v: F.lit(True), 0.3,
                    "ssn|social security|insurance number", 0.9),
}
BASE_KINDS = ["email", "ip", "card", "phone"]
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def spans_of(text: Column, kind: str) -> Column:
    """Valid spans of one kind: leftmost matches, code-point offsets, end exclusive.

    The pieces between matches have known lengths, which gives every match its offset.
    """
    pattern, hint, valid, score, words, raised = KINDS[kind]
    rank = list(KINDS).index(kind)
    both = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def add(state: Column, pair: Column) -> Column:
        start = state["end"] + F.length(pair["before"])
        end = start + F.length(pair["match"])
        near = F.lower(F.right(pair["before"], F.lit(CONTEXT))).rlike(rf"\b(?:{words})")
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        F.when(near, raised).otherwise(score).alias("score"))
        return F.struct(F.coalesce(end, state["end"]).alias("end"), F.when(
            pair["match"].isNotNull() & valid(pair["match"]), F.concat(state["found"], F.array(span)))
            .otherwise(state["found"]).cast(SPAN).alias("found"))

    found = F.aggregate(both, F.struct(F.lit(0).alias("end"), F.array().cast(SPAN).alias("found")), add,
                        lambda state: state["found"])
    return F.when(hint(text), found).otherwise(F.array().cast(SPAN))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``pii``, the array of spans found in the whole ``text``, ordered by start.

    One narrow pass without shuffles. Spans of different kinds may overlap. A null or empty
    text has an empty array; an input column named ``pii`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.withColumns({f"_{kind}": spans_of(text, kind) for kind in KINDS})
    return (found.withColumn("pii", F.array_sort(F.filter(F.concat(*[F.col(f"_{k}") for k in KINDS]),
                                                          lambda s: s["score"] >= LEAST_SCORE)))
            .drop(*[f"_{kind}" for kind in KINDS]))


def of_kinds(spans: str, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlaps become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(
        spans, start, lambda a, s: F.when(s["start"] >= a["at"], F.struct(
            s["end"].alias("at"), F.concat(a["out"], F.substr(text, a["at"] + 1, s["start"] - a["at"]),
                                           F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("out")))
        .otherwise(F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))),
        lambda a: F.concat(a["out"], F.substr(text, a["at"] + 1)))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
