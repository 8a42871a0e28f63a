"""Leakage-safe card history features, computed without a per-card hot spot.

Each payment gets features from its card's *earlier* payments only:

* ``txn_count_1h``, ``txn_count_24h``, ``txn_value_24h`` over ``[t - w, t)``
  (rows at the same instant are excluded);
* ``card_amt_avg_30d``: mean of zero-filled amounts over ``[t - 30 days, t)``,
  or the row's own amount when that frame is empty;
* expanding statistics over earlier rows, where "earlier" is a smaller time or
  the same time and a smaller tie-break key: mean and maximum of non-null
  amounts (deviation, ratio and largest-so-far flags);
* ``card_age_days`` since the card's first payment.

Scale design. One card may hold a large share of all rows, so a window
partitioned by card alone would put that share in one task. Instead rows are
partitioned by (card, UTC day). A row's 1 h and 24 h frames lie in its own day
and the previous one, so each row is also copied, narrow, into the next day's
partition; for the 30 day frame a copy goes to the day 30 days on, which holds
the partial boundary day. Full days in between, and everything before the day
for the expanding statistics, come from a per-(card, day) aggregate whose size
is bounded by cards times active days, not by rows. The largest window task
therefore holds about three days of one card's payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.common import join_large

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
LONG_WINDOW_DAYS = 30

HISTORY_FEATURES = (
    "txn_count_1h", "txn_count_24h", "txn_value_24h", "card_amt_avg_30d",
    "amt_was_missing", "amt_no_history", "amt_dev_from_card_mean",
    "amt_dev_ratio_card_mean", "is_largest_for_card", "card_age_days",
)

_KIND_OWN, _KIND_NEXT_DAY, _KIND_LONG = 0, 1, 2


def card_history_features(rows: DataFrame, *, keys: Sequence[str],
                          tie_break: Sequence[str], card_col: str = "card_uid",
                          time_col: str = "t_us", amount_col: str = "amount",
                          lifetime_col: str | None = None,
                          prior: DataFrame | None = None) -> DataFrame:
    """History features for every row of ``rows``.

    ``rows`` holds one row per event with the key columns, the card id, the event
    time in microseconds (``time_col``), the amount (null when missing) and the
    ``tie_break`` columns that order rows of one card at the same instant.
    Returns ``keys`` + ``card_col`` + the history feature columns.

    For incremental use on stored card state: rows whose ``lifetime_col`` is false
    (the stored recent entries) count in the 1 h, 24 h and 30 d frames only, and
    ``prior`` (card_uid, prior_nn, prior_sum, prior_max, prior_first_t) supplies
    the lifetime totals of everything before them.
    """
    day = F.floor(F.col(time_col) / F.lit(MICROS_PER_DAY))
    carry = list(dict.fromkeys([*keys, *tie_break]))
    lifetime = F.col(lifetime_col) if lifetime_col else F.lit(True)
    base = rows.select(*[F.col(c) for c in carry], F.col(card_col).alias("_card"),
                       F.col(time_col).alias("_t"), F.col(amount_col).cast("double").alias("_a"),
                       day.alias("_day"), lifetime.alias("_life"))

    # Own rows plus two narrow copies: into the next day (1 h / 24 h frames) and
    # into the day LONG_WINDOW_DAYS later (partial boundary day of the 30 d frame).
    shifted = F.explode(F.array(
        F.struct(F.lit(_KIND_OWN).alias("kind"), F.col("_day").alias("bucket")),
        F.struct(F.lit(_KIND_NEXT_DAY).alias("kind"), (F.col("_day") + 1).alias("bucket")),
        F.struct(F.lit(_KIND_LONG).alias("kind"),
                 (F.col("_day") + LONG_WINDOW_DAYS).alias("bucket")),
    ))
    spread = base.select("*", shifted.alias("_s")).select(
        "*", F.col("_s.kind").alias("_kind"), F.col("_s.bucket").alias("_bucket")).drop("_s")

    # A frame [t - w, t) is the running total before t less the one before t - w. Totals
    # from the start of a partition grow row by row, while Spark recomputes a sliding
    # frame for every row. Markers at t - w pick up the earlier totals; amounts are summed
    # as decimals, so that the difference loses no digits.
    spans = {"1h": MICROS_PER_HOUR, "24h": MICROS_PER_DAY, "long": LONG_WINDOW_DAYS * MICROS_PER_DAY}
    marks = [F.struct(F.lit(None).cast("string").alias("span"), F.col("_t").alias("at"))]
    marks += [F.struct(F.lit(name).alias("span"), (F.col("_t") - width).alias("at"))
              for name, width in spans.items()]
    marked = spread.withColumn("_m", F.explode(F.when(
        F.col("_kind") == _KIND_OWN, F.array(*marks)).otherwise(F.array(marks[0])))) \
        .select("*", F.col("_m.span").alias("_span"), F.col("_m.at").alias("_at")).drop("_m")

    part = Window.partitionBy("_card", "_bucket")
    w_time = part.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    w_before = part.orderBy("_at", *tie_break).rowsBetween(Window.unboundedPreceding, -1)
    a0 = F.coalesce(F.col("_a"), F.lit(0.0))
    event = F.col("_span").isNull()
    own = event & (F.col("_kind") == _KIND_OWN) & F.col("_life")
    totals = marked.select(
        "*",
        F.count(F.when(event, 1)).over(w_time).alias("_n"),
        F.coalesce(F.sum(F.when(event, a0.cast("decimal(28,10)"))).over(w_time), F.lit(0)).alias("_s"),
        F.count(F.when(own, F.col("_a"))).over(w_before).alias("_nn_own"),
        F.sum(F.when(own, F.col("_a"))).over(w_before).alias("_s_own"),
        F.max(F.when(own, F.col("_a"))).over(w_before).alias("_mx_own"),
    ).where(F.col("_kind") == _KIND_OWN)

    def since(total: str, span: str) -> Column:
        return F.max(F.when(event, F.col(total))) - F.max(F.when(F.col("_span") == span, F.col(total)))

    windowed = totals.groupBy("_card", "_bucket", "_t", "_a", "_life", *carry).agg(
        since("_n", "1h").alias("_n1h"), since("_n", "24h").alias("_n24h"),
        since("_s", "24h").cast("double").alias("_s24h"),
        since("_n", "long").alias("_nlong_edge"), since("_s", "long").cast("double").alias("_slong_edge"),
        *[F.max(F.when(event, F.col(f"_{name}_own"))).alias(f"_{name}_day") for name in ("nn", "s", "mx")])

    daily = _daily_prefix(base)
    joined = join_large(windowed, daily, (windowed["_card"] == daily["_dcard"]) &
                        (windowed["_bucket"] == daily["_dday"]), "left")

    if prior is not None:
        p = prior.select(F.col("card_uid").alias("_pcard"), F.col("prior_nn").alias("_pnn"),
                         F.col("prior_sum").alias("_psum"), F.col("prior_max").alias("_pmax"),
                         F.col("prior_first_t").alias("_pfirst"))
        joined = joined.join(p, joined["_card"] == p["_pcard"], "left")
    else:
        joined = joined.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                                      (("_pnn", "long"), ("_psum", "double"), ("_pmax", "double"),
                                       ("_pfirst", "long"))])
    nn_before = (F.coalesce(F.col("_nn_prev"), F.lit(0)) + F.col("_nn_day")
                 + F.coalesce(F.col("_pnn"), F.lit(0)))
    s_before = (F.coalesce(F.col("_s_prev"), F.lit(0.0)) + F.coalesce(F.col("_s_day"), F.lit(0.0))
                + F.coalesce(F.col("_psum"), F.lit(0.0)))
    mean_before = F.when(nn_before > 0, s_before / nn_before)
    max_before = F.greatest(F.col("_mx_prev"), F.col("_mx_day"), F.col("_pmax"))
    first_t = F.least(F.col("_first_t"), F.col("_pfirst"))
    n_long = F.col("_nlong_edge") + F.coalesce(F.col("_n_mid"), F.lit(0))
    s_long = (F.coalesce(F.col("_slong_edge"), F.lit(0.0))
              + F.coalesce(F.col("_s_mid"), F.lit(0.0)))

    return joined.select(
        *[F.col(k) for k in keys],
        F.col("_card").alias(card_col),
        F.col("_n1h").cast("int").alias("txn_count_1h"),
        F.col("_n24h").cast("int").alias("txn_count_24h"),
        F.coalesce(F.col("_s24h"), F.lit(0.0)).alias("txn_value_24h"),
        F.when(n_long > 0, s_long / n_long).otherwise(a0).alias("card_amt_avg_30d"),
        F.col("_a").isNull().cast("tinyint").alias("amt_was_missing"),
        mean_before.isNull().cast("tinyint").alias("amt_no_history"),
        F.when(mean_before.isNull(), F.lit(0.0)).otherwise(a0 - mean_before)
         .alias("amt_dev_from_card_mean"),
        F.when(mean_before.isNull() | (F.abs(mean_before) <= 1e-9), F.lit(1.0))
         .otherwise(a0 / mean_before).alias("amt_dev_ratio_card_mean"),
        (max_before.isNull() | (a0 > max_before)).cast("tinyint").alias("is_largest_for_card"),
        ((F.col("_t") - first_t) / F.lit(float(MICROS_PER_DAY))).alias("card_age_days"),
    )


def _daily_prefix(base: DataFrame) -> DataFrame:
    """Per (card, day): totals of earlier days, and of the full days inside the 30 d frame.

    This table has one row per card and active day, so a card with many payments
    still contributes only as many rows as it has days.
    """
    life_a = F.when(F.col("_life"), F.col("_a"))
    per_day = base.groupBy("_card", "_day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.coalesce(F.col("_a"), F.lit(0.0))).alias("_s0"),
        F.count(life_a).alias("_nn"),
        F.sum(life_a).alias("_s"),
        F.max(life_a).alias("_mx"),
        F.min(F.when(F.col("_life"), F.col("_t"))).alias("_tmin"),
    )
    by_day = Window.partitionBy("_card").orderBy("_day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    # Days d-29 .. d-2 lie wholly inside [t - 30 d, t) for any t in day d.
    mid = by_day.rangeBetween(-(LONG_WINDOW_DAYS - 1), -2)
    return per_day.select(
        F.col("_card").alias("_dcard"),
        F.col("_day").alias("_dday"),
        F.sum("_nn").over(earlier).alias("_nn_prev"),
        F.sum("_s").over(earlier).alias("_s_prev"),
        F.max("_mx").over(earlier).alias("_mx_prev"),
        F.sum("_n").over(mid).alias("_n_mid"),
        F.sum("_s0").over(mid).alias("_s_mid"),
        F.min("_tmin").over(Window.partitionBy("_card")).alias("_first_t"),
    )


def history_input(df: DataFrame, *, card: Column, time_micros: Column, amount: Column,
                  extra: Sequence[Column] = ()) -> DataFrame:
    """Narrow projection in the shape card_history_features expects."""
    return df.select(*extra, card.alias("card_uid"), time_micros.alias("t_us"),
                     amount.alias("amount"))
