"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import MERCATOR_RADIUS

# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def parse_number(text: str | Column) -> Column:
    """Text to double: outer spaces ignored, anything but a plain number that a double can hold is NULL."""
    trimmed = F.trim(col(text))
    number = trimmed.cast("double")
    return F.when(trimmed.rlike(_NUMBER_PATTERN) & (F.abs(trimmed.try_cast("double")) < float("inf")), number)


def contains_any(c: str | Column, words: Iterable[str]) -> Column:
    """True when the text contains one of the words (case-sensitive); NULL text gives NULL."""
    expr = None
    for w in words:
        term = F.instr(col(c), w) > 0
        expr = term if expr is None else (expr | term)
    return expr


def na_text(c: str | Column) -> Column:
    """Text form of a value for ids: NULL prints as ``NA``."""
    return F.coalesce(col(c).cast("string"), F.lit("NA"))


def sample_id(*parts: str | Column) -> Column:
    """Join id parts with '_'; dates print as yyyy-MM-dd and NULLs as NA."""
    rendered = []
    for p in parts:
        c = col(p)
        rendered.append(na_text(c))
    return F.concat_ws("_", *rendered)


def date_text(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyy-MM-dd")


def event_sample_id(site: str, date: str, first: str, second: str) -> Column:
    """Site, date (yyyy-MM-dd) and two event fields joined by '_', NULL as NA."""
    return sample_id(col(site), date_text(date), col(first), col(second))


def mercator_x(lon: str | Column) -> Column:
    return F.lit(MERCATOR_RADIUS) * F.radians(col(lon))


def mercator_y(lat: str | Column) -> Column:
    return F.lit(MERCATOR_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(col(lat)) / 2))


def null_if_not_positive(c: str | Column) -> Column:
    """Expectation sentinels: values at or below zero mean 'unknown'."""
    return F.when(col(c) > 0, col(c))


def digits_to_long(c: str | Column) -> Column:
    """Reach id text to bigint; anything but plain digits that fit is NULL."""
    trimmed = F.trim(col(c))
    return F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("long"))
