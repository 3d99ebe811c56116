"""Built-in column expressions (JVM side, inside whole-stage code generation).

Nothing here is a Python UDF: every helper returns a ``Column`` made of
``pyspark.sql.functions`` calls, so Catalyst can fold, push down and code-generate it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around a raw rating before it is validated.
STARS_WHITESPACE = " \t\r\n"
# An unsigned decimal literal: one or more ASCII digits, optionally a point and digits.
STARS_LITERAL = r"^[0-9]+(\.[0-9]+)?$"
# Valid ratings lie in this closed range.
STARS_MIN, STARS_MAX = 1.0, 5.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present_id(c: Column | str) -> Column:
    """True when an id is non-null and not the empty string (ids are never trimmed)."""
    c = _col(c)
    return c.isNotNull() & (F.length(c) > 0)


def trim_space(c: Column | str) -> Column:
    """Strip spaces, tabs, carriage returns and line feeds from both ends."""
    return F.trim(_col(c), F.lit(STARS_WHITESPACE))


def stars_literal_ok(c: Column | str) -> Column:
    """True when the trimmed text is an unsigned decimal literal (null is not)."""
    return F.coalesce(trim_space(c).rlike(STARS_LITERAL), F.lit(False))


def parse_stars(c: Column | str) -> Column:
    """Numeric value of a raw rating text, or null when it is not a decimal literal."""
    return F.when(stars_literal_ok(c), trim_space(c).try_cast("double"))


def encode_flag(c: Column | str) -> Column:
    """Exactly ``'True'`` -> 1.0 and ``'False'`` -> 0.0; every other value -> null."""
    c = _col(c)
    return F.when(c == F.lit("True"), F.lit(1.0)).when(c == F.lit("False"), F.lit(0.0))


def round9(c: Column | str) -> Column:
    """Round a similarity weight to 9 decimals, so ties and signs are stable."""
    return F.round(_col(c), 9)


def clamp(c: Column | str, lo: float = STARS_MIN, hi: float = STARS_MAX) -> Column:
    """Limit a score to ``[lo, hi]`` (a null stays null)."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def reset_outside(c: Column | str, default: float = 2.5, lo: float = STARS_MIN, hi: float = STARS_MAX) -> Column:
    """Replace a score below ``lo`` or above ``hi`` by ``default``."""
    c = _col(c)
    return F.when((c < F.lit(lo)) | (c > F.lit(hi)), F.lit(default)).otherwise(c)


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(micros_per_day)).cast("int"))
