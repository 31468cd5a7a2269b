"""Column expressions shared by the layers."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Inclusive age bands of the customer segments; every other age, NULL included,
# falls into the catch-all band.
AGE_BANDS = (("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54))
AGE_OTHER = "55+"



def _hundred() -> Column:
    """A decimal 100 of precision 3, which keeps percentage quotients at a high scale."""
    return F.lit(Decimal("100"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip leading and trailing spaces only; tabs and newlines stay."""
    return F.trim(_col(c))


def normalize_id(c) -> Column:
    """Natural ids compare trimmed of spaces and lower-cased."""
    return F.lower(F.trim(_col(c)))


def pack_id(c) -> Column:
    """An id in binary form: 16 bytes for a lower-case UUID, and its text after 17 zero
    bytes for any other.  ``unpack_id`` gives the same text back."""
    c = _col(c)
    is_uuid = (F.length(c) == 36) & c.rlike("^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
    return F.when(is_uuid, F.unhex(F.replace(c, F.lit("-"), F.lit("")))).otherwise(F.concat(F.lit(bytes(17)), c.cast("binary")))


def unpack_id(c) -> Column:
    """The text of an id in binary form."""
    c = _col(c)
    digits = F.lower(F.hex(c))
    groups = [F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.when(F.length(c) == 16, F.concat_ws("-", *groups)).otherwise(F.substring(c, 18, 1 << 30).cast("string"))


ORDER_IDS = ("order_id", "customer_id", "product_id")


def pack_ids(rows: DataFrame) -> DataFrame:
    """Rows with order, customer and product ids in binary form, in which Spark deals them
    out at half the size.  Ids that are in that form already stay."""
    return rows.withColumns({f.name: pack_id(f.name) for f in rows.schema if f.name in ORDER_IDS and f.dataType == T.StringType()})


def unpack_ids(rows: DataFrame) -> DataFrame:
    """Rows with these ids as text again."""
    return rows.withColumns({f.name: unpack_id(f.name) for f in rows.schema if f.name in ORDER_IDS and f.dataType == T.BinaryType()})


def age_group(age, bands: Sequence[tuple[str, int, int]] = AGE_BANDS, other: str = AGE_OTHER) -> Column:
    """Band an age into the segment labels; NULL and out-of-band ages get ``other``."""
    age = _col(age)
    expr = None
    for label, lo, hi in bands:
        cond = age.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(other)


def first_failing(rules: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first rule whose failure condition is TRUE, else NULL.

    A condition that evaluates to NULL (unknown) does not fail, which is how a
    NULL attribute passes a range rule.
    """
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def round_money(c, scale: int = 2) -> Column:
    """Round half away from zero (decimal HALF_UP)."""
    return F.round(_col(c), scale)


def signed(c, sign="sign") -> Column:
    """The value, or its opposite where ``sign`` is negative, in the same type."""
    return F.when(_col(sign) < 0, -_col(c)).otherwise(_col(c))


def exact_mean(c, scale: int = 2) -> Column:
    """Mean of the non-NULL values, rounded once, half away from zero.

    ``avg`` of a decimal is rounded to six places first, which can round twice;
    dividing the exact sum by the count keeps one rounding step.
    """
    c = _col(c)
    return F.round(F.try_divide(F.sum(c), F.count(c).cast(T.DecimalType(20, 0))), scale)


def pct_of(numerator, denominator, scale: int = 2, limit: str | None = None) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero.

    Both sides should be decimals of modest precision (money, not sums widened
    to 38 digits) so the quotient keeps enough scale to round exactly once.
    NULL when the denominator is 0 or NULL.  With ``limit`` (for example
    ``"999.99"``) a value whose magnitude exceeds it becomes NULL instead of
    overflowing the target decimal.
    """
    value = F.round(F.try_divide(_col(numerator) * _hundred(), _col(denominator)), scale)
    if limit is not None:
        value = F.when(F.abs(value) <= F.lit(Decimal(limit)), value)
    return value


def count_pct(part, whole, scale: int = 2) -> Column:
    """``100 * part / whole`` for counts, exact in decimals, NULL when whole is 0."""
    part = _col(part).cast(T.DecimalType(20, 0))
    whole = _col(whole).cast(T.DecimalType(20, 0))
    return F.round(F.try_divide(part * _hundred(), whole), scale)
