"""Reference SQL (DuckDB dialect) that states what some queries return, used as tests."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def event_sql(name: str) -> str:
    """SQL over the parsed inbound messages, which it reads as ``parsed_events``."""
    return f"WITH parsed_events AS ({reference_sql('parse_event_messages')})\nSELECT * FROM ({reference_sql(name)})"


def feature_sql(name: str) -> str:
    """SQL over the features of all payments, and over the live ones of every date."""
    parts = ("card_velocity_features", "amount_history_features", "calendar_email_features", "device_rate_map")
    return "WITH " + ",\n".join(f"{p} AS ({reference_sql(p)})" for p in parts) + f"\nSELECT * FROM ({reference_sql(name)})"
