"""Scalar operations of the staging models, each returning a ``Column``.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen;
none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: ColumnOrName) -> Column:
    """Any value as text (the models' ``::varchar``)."""
    return _c(c).cast("string")


def as_int_sql(name: str) -> str:
    """SQL text: a number as int, rounded half to even; a value outside int fails the job.

    Counts are stored as floats at the source, so a plain cast (which truncates) would
    turn 2.9999999 into 2. NaN, infinities and out-of-range values raise rather than
    being silently altered.
    """
    x = f"CAST({name} AS DOUBLE)"
    return (f"CASE WHEN {name} IS NULL THEN CAST(NULL AS INT) "
            f"WHEN bround({x}, 0) BETWEEN -2147483648 AND 2147483647 THEN CAST(bround({x}, 0) AS INT) "
            f"ELSE raise_error(concat('cannot represent as int: ', CAST({name} AS STRING))) END")


def as_int(name: str) -> Column:
    """Column version of :func:`as_int_sql` (the models' ``::int`` on stored floats)."""
    return F.expr(as_int_sql(name))


def as_double(c: ColumnOrName) -> Column:
    """The models' ``::float``: an 8-byte double. A 4-byte float widens exactly."""
    return _c(c).cast("double")


def as_date(c: ColumnOrName) -> Column:
    return _c(c).cast("date")


def as_timestamp(c: ColumnOrName) -> Column:
    """A zone-less timestamp; a date becomes midnight of that day."""
    return _c(c).cast("timestamp_ntz")


def lower_label(c: ColumnOrName) -> Column:
    """Lower-case a label without trimming it ('delivered ' stays distinct)."""
    return F.lower(_c(c))


def normalized_label(c: ColumnOrName) -> Column:
    """Lower-case and trim blanks, so 'DELIVERED', 'Delivered' and 'delivered ' agree."""
    return F.lower(F.trim(_c(c)))


def date_part_of(c: ColumnOrName, part: str) -> Column:
    """Year, month or quarter of a date as int."""
    fn = {"year": F.year, "month": F.month, "quarter": F.quarter, "day": F.dayofmonth}[part]
    return fn(_c(c)).cast("int")


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_c(c).cast("date"), "month")


def line_gmv(qty: ColumnOrName, price: ColumnOrName, freight: ColumnOrName) -> Column:
    """Line value: quantity times unit price, plus freight once per line, in double.

    A NULL operand makes the value NULL, which sums then skip.
    """
    return as_double(qty) * as_double(price) + as_double(freight)


# Accented Latin letters and the base letters they fold to, position by position:
# ã á â à -> a, é ê -> e, í -> i, ó ô õ -> o, ú ü -> u, ç -> c, ñ -> n, and the upper case.
ACCENTED = "ãáâàéêíóôõúüçñÃÁÂÀÉÊÍÓÔÕÚÜÇÑ"
UNACCENTED = "aaaaeeiooouucnAAAAEEIOOOUUCN"


def fold_accents(c: ColumnOrName) -> Column:
    """Replace accented Latin letters by their base letter, keeping case and all else."""
    return F.translate(_c(c), ACCENTED, UNACCENTED)


def zip_prefix_levels(c: ColumnOrName, levels=(1, 2, 3, 4)) -> list[Column]:
    """The first n characters of a zip prefix for each n; leading zeros are kept."""
    return [F.substring(_c(c), 1, n) for n in levels]


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: ColumnOrName, lng1: ColumnOrName, lat2: ColumnOrName, lng2: ColumnOrName) -> Column:
    """Great-circle distance in km between two points on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lng2)) - F.radians(_c(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
