"""Column expressions used across the order tables.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and is safe with ANSI mode on (the ``try_`` forms return NULL
instead of raising on bad input).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is summed and averaged exactly as decimals, then rounded half away
# from zero and returned as double. Doubles are converted through their
# shortest decimal text, so 1.005 stays 1.005.
MONEY_TYPE = DecimalType(38, 8)

# Invoice time text: one- or two-digit month, day and hour, four-digit year,
# two-digit minutes, nothing else.
INVOICE_TIME_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
INVOICE_TIME_FORMAT = "M/d/yyyy H:mm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL, empty, or spaces only (U+0020). A tab or no-break space is text."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def has_text(c: Column | str) -> Column:
    """Not NULL and not only spaces; never NULL itself."""
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def parse_invoice_time(c: Column | str) -> Column:
    """Parse ``M/d/yyyy H:mm`` strictly; NULL when the text does not fit or
    names no real date. Interpreted in the session time zone (UTC)."""
    c = _col(c)
    return F.when(
        c.rlike(INVOICE_TIME_PATTERN),
        F.try_to_timestamp(c, F.lit(INVOICE_TIME_FORMAT)),
    )


def not_nan(c: Column | str) -> Column:
    """The value, or NULL when it is NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def money(c: Column | str) -> Column:
    """A double as an exact decimal; NULL if it is not finite, or 1e30 or more."""
    return _col(c).try_cast(MONEY_TYPE)


def _exact_or_plain(c: Column | str, exact: Callable[[Column], Column], plain: Callable[[Column], Column]) -> Column:
    """``exact`` over decimals, in cents. Where an amount or the result has too
    many digits for that, ``plain`` over doubles: no amount is left out."""
    finite = F.when(F.abs(_col(c)) < float("inf"), _col(c))
    in_cents = F.round(exact(money(c)), 2).cast("double")
    return F.when(F.max(F.abs(finite)) < 1e30, F.coalesce(in_cents, plain(finite))).otherwise(plain(finite))


def money_sum(c: Column | str) -> Column:
    """Sum of a double column, exact and rounded to cents; values that are not
    finite are skipped, NULL if nothing is left."""
    return _exact_or_plain(c, F.try_sum, F.sum)


def money_avg(c: Column | str) -> Column:
    """Mean of a double column, in the same way."""
    return _exact_or_plain(c, F.try_avg, F.avg)


def round_money(c: Column | str) -> Column:
    """Round a decimal half away from zero to cents and return a double."""
    return F.round(_col(c), 2).cast("double")


def short_digest(c: str) -> Column:
    """A text in half its bytes if it is a SHA-256 hex digest. The first byte tells
    digests from other texts, so different texts stay different."""
    is_digest = F.col(c).rlike(r"^[0-9a-f]{64}\z")
    other = F.concat(F.lit(b"\x00"), F.col(c).cast("binary"))
    return F.when(is_digest, F.concat(F.lit(b"\x01"), F.unhex(c))).otherwise(other)


def full_digest(c: str) -> Column:
    """The text that :func:`short_digest` shortened."""
    digits = F.expr(f"substring(`{c}`, 2)")
    is_digest = F.expr(f"substring(`{c}`, 1, 1)") == F.lit(b"\x01")
    return F.when(is_digest, F.lower(F.hex(digits))).otherwise(digits.cast("string"))


def sequence(ts: Column | str = "cdc_sequence_ts", batch: Column | str = "cdc_sequence_batch_id") -> Column:
    """The change sequence: time first, then batch id compared as text."""
    return F.struct(_col(ts).alias("ts"), _col(batch).alias("batch"))
