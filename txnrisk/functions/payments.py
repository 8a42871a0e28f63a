"""Column expressions for payment rows: card key, event time, calendar and mail flags.

All are plain Catalyst expressions, so they run inside whole-stage codegen and
are shared by the batch, point-in-time and streaming feature jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# TransactionDT counts seconds from 2017-12-01 00:00:00 UTC; this is that instant
# in seconds since the Unix epoch.
ORIGIN_EPOCH_SECONDS = 1_512_086_400
# 2017-12-01 was a Friday: weekday 4 when Monday is 0.
ORIGIN_WEEKDAY = 4
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# The six card attributes that together identify a card, in key order.
CARD_KEY_COLUMNS = ("card1", "card2", "card3", "card5", "card6", "addr1")
CARD_KEY_SEPARATOR = "|"
CARD_KEY_MISSING = "NA"

# The 17 engineered model inputs, in table order.
ENGINEERED_FEATURES = (
    "txn_count_1h", "txn_count_24h", "txn_value_24h", "amt_was_missing", "amt_no_history",
    "amt_dev_from_card_mean", "amt_dev_ratio_card_mean", "is_largest_for_card",
    "hour_of_day", "day_of_week", "is_weekend", "is_late_night", "card_age_days",
    "p_email_was_missing", "p_email_is_free", "card_amt_avg_30d", "device_type_fraud_rate",
)
TARGET_DERIVED_FEATURES = ("device_type_fraud_rate",)

# Purchaser mail domains treated as free providers (compared lower-cased, untrimmed).
FREE_EMAIL_DOMAINS = (
    "gmail.com", "googlemail.com", "yahoo.com", "yahoo.co.uk", "yahoo.fr",
    "yahoo.de", "yahoo.es", "yahoo.co.jp", "ymail.com", "hotmail.com",
    "hotmail.co.uk", "hotmail.fr", "hotmail.de", "hotmail.es", "outlook.com",
    "outlook.es", "live.com", "live.com.mx", "live.fr", "msn.com", "aol.com",
    "aim.com", "icloud.com", "me.com", "mac.com", "mail.com", "gmx.de",
    "web.de", "protonmail.com", "yandex.ru", "zoho.com",
)


def null_nan(c: Column) -> Column:
    """NaN as null, so every aggregate treats it as missing."""
    return F.when(~F.isnan(c), c)


def card_uid(columns=CARD_KEY_COLUMNS) -> Column:
    """Card identity: the six card fields as text joined by '|', null as 'NA'."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(CARD_KEY_MISSING)) for c in columns]
    return F.concat_ws(CARD_KEY_SEPARATOR, *parts)


def event_time(dt: Column) -> Column:
    """Event time of a TransactionDT offset in seconds (fractions kept)."""
    return F.timestamp_seconds(dt + F.lit(ORIGIN_EPOCH_SECONDS))


def time_micros(dt: Column) -> Column:
    """Microseconds since the TransactionDT origin; the ordering key of card history."""
    return F.round(dt.cast("double") * MICROS_PER_SECOND).cast("long")


def hour_of_day(dt: Column) -> Column:
    """UTC hour 0-23 of a TransactionDT offset, independent of the session zone."""
    return F.floor(F.pmod(dt.cast("double"), F.lit(float(SECONDS_PER_DAY))) / 3600)


def day_of_week(dt: Column) -> Column:
    """Weekday of a TransactionDT offset, Monday 0 to Sunday 6."""
    return F.pmod(F.floor(dt.cast("double") / SECONDS_PER_DAY) + ORIGIN_WEEKDAY, F.lit(7))


def flag(cond: Column) -> Column:
    """A condition as a 0/1 tinyint, false for null."""
    return F.coalesce(cond, F.lit(False)).cast("tinyint")


def email_is_free(domain: Column) -> Column:
    return flag(F.lower(domain).isin(*FREE_EMAIL_DOMAINS))


def calendar_columns(dt: Column) -> dict[str, Column]:
    """hour_of_day, day_of_week, is_weekend and is_late_night (hour 0-4) as tinyints."""
    hour = hour_of_day(dt)
    day = day_of_week(dt)
    return {
        "hour_of_day": hour.cast("tinyint"),
        "day_of_week": day.cast("tinyint"),
        "is_weekend": flag(day >= 5),
        "is_late_night": flag(hour <= 4),
    }


def email_columns(domain: Column) -> dict[str, Column]:
    return {
        "p_email_was_missing": flag(domain.isNull()),
        "p_email_is_free": email_is_free(domain),
    }
