"""Reusable column expressions.

All helpers return ``Column`` objects made of built-in functions, so they stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^[+-]?[0-9]+\z"
DIGITS = r"^[0-9]+\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c, kind: str = "bigint") -> Column:
    """Parse text that is an optional sign and ASCII digits; null otherwise or on overflow."""
    c = col_(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast(kind))


def int_or(c, default: int, kind: str = "bigint") -> Column:
    return F.coalesce(int_text(c, kind), F.lit(default).cast(kind))


def double_or(c, default: float = -1.0) -> Column:
    """Text to double, with ``default`` for anything unparsable (never raises under ANSI)."""
    c = col_(c)
    return F.coalesce(c.try_cast("double"), F.lit(default).cast("double"))


def md5_prefix_unit(text: Column) -> Column:
    """First 8 hex digits of MD5(text) as an unsigned integer divided by 2^32, in [0, 1)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def salted_key(id_text: Column, keep_id: bool = True) -> Column:
    """Row key spreading ids over regions: first 8 hex digits of MD5 of the id text, ``_``, the id."""
    prefix = F.substring(F.md5(id_text), 1, 8)
    return F.concat(prefix, F.lit("_"), id_text) if keep_id else prefix


def keyed_split(key_text: Column, train_fraction: float = 0.8) -> Column:
    """'train' or 'test' from a hash of the key text: repeatable on any cluster layout."""
    return F.when(md5_prefix_unit(key_text) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def hour_token(c) -> Column:
    """Second space-separated token up to its first colon, or '0' when there is none."""
    c = col_(c)
    tok = F.get(F.split(c, " ", -1), 1)
    hour = F.substring_index(tok, ":", 1)
    return F.coalesce(hour, F.lit("0"))


def leading_time(c) -> Column:
    """The ``yyyy-MM-dd HH:mm:ss`` with which a text starts; null where it starts with no real date and time."""
    text = F.substring(col_(c), 1, 19)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def seeded_split(df, key: Column, train_fraction: float = 0.7, seed: int = 42):
    """(train, test): each row goes by a hash of its key text and the seed.

    Unlike ``randomSplit`` the assignment depends only on the row, not on
    partitioning or row order, so it is the same on every cluster layout and
    after any executor loss. Rows with equal keys land on the same side.
    """
    side = keyed_split(F.concat(F.lit(f"{seed}:"), key.cast("string")), train_fraction)
    tagged = df.withColumn("_side", side)
    return (tagged.filter(F.col("_side") == "train").drop("_side"),
            tagged.filter(F.col("_side") == "test").drop("_side"))


def dot(a, b) -> Column:
    """Dot product of two equal-length numeric arrays."""
    return F.aggregate(F.zip_with(col_(a), col_(b), lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def norm2(a) -> Column:
    """Euclidean norm of a numeric array."""
    return F.sqrt(F.aggregate(F.transform(col_(a), lambda x: x * x), F.lit(0.0), lambda s, v: s + v))
