"""Hierarchical keys of the keyed publish/subscribe store.

A key is a chain of chunks separated by '/'. In a pattern, ``*`` stands for
exactly one chunk, ``**`` for zero or more chunks, and every other chunk only
for itself (case counts). A key with an empty chunk (leading, trailing or
doubled '/') is invalid and matches nothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys with no empty chunk. ``\z`` ends the text; ``$`` would also match before a last line break.
VALID_KEY_REGEX = r"^[^/]+(/[^/]+)*\z"

_PLAIN = set(string.ascii_letters + string.digits + "_")


def _escape(chunk: str) -> str:
    # A backslash before ASCII punctuation is a literal in both Java and RE2
    # syntax; letters, digits and non-ASCII characters stand for themselves.
    return "".join(c if (c in _PLAIN or ord(c) > 127) else "\\" + c for c in chunk)


def pattern_regex(pattern: str) -> str:
    """Anchored regular expression over '/' + key for a key pattern."""
    chunks = pattern.split("/")
    if any(c == "" for c in chunks):
        raise ValueError(f"key pattern {pattern!r} has an empty chunk")
    parts = []
    for chunk in chunks:
        if chunk == "**":
            parts.append("(?:/[^/]+)*")
        elif chunk == "*":
            parts.append("/[^/]+")
        else:
            parts.append("/" + _escape(chunk))
    return "^" + "".join(parts) + r"\z"


def literal_prefix(pattern: str) -> list[str]:
    """The leading chunks of a pattern that are plain literals."""
    out = []
    for chunk in pattern.split("/"):
        if chunk in ("*", "**"):
            break
        out.append(chunk)
    return out


def is_valid_key(key: Column) -> Column:
    return key.isNotNull() & key.rlike(VALID_KEY_REGEX)


def matches(key: Column, pattern: str) -> Column:
    """True when ``key`` is valid and matches ``pattern``."""
    return is_valid_key(key) & F.concat(F.lit("/"), key).rlike(pattern_regex(pattern))


def fixed6(value: Column) -> Column:
    """A number in fixed notation with six decimals (no exponent); null stays null."""
    return F.when(value.isNotNull(), F.format_string("%.6f", value))


def position_key(bus_id="bus_id", timestamp="timestamp") -> Column:
    """bus/{bus_id}/location/{timestamp:.6f}; null if either part is null."""
    return F.concat(F.lit("bus/"), F.col(bus_id), F.lit("/location/"), fixed6(F.col(timestamp)))


def air_reading_key(location: Column, payload: Column) -> Column:
    """environment/air_quality/publish/{location}/{timestamp:.6f}.

    The timestamp is rounded half up from its digits in the JSON ``payload``,
    which a double would not keep; one too long for a decimal is taken as a double.
    """
    exact = F.from_json(payload, "timestamp decimal(38, 6)").getField("timestamp").cast("string")
    rough = F.from_json(payload, "timestamp double").getField("timestamp")
    return F.concat(F.lit("environment/air_quality/publish/"), location, F.lit("/"), F.coalesce(exact, fixed6(rough)))


def alert_key(timestamp="timestamp") -> Column:
    """environment/air_quality/restricted_areas/{timestamp:.6f}."""
    return F.concat(F.lit("environment/air_quality/restricted_areas/"), fixed6(F.col(timestamp)))
