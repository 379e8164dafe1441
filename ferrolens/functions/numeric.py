"""Numeric expressions: guarded ratios, bins and missing-value tests."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def valid_number(c: Column | str) -> Column:
    """The value, or NULL when it is NaN, so averages skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, 0.0 when the denominator is zero or NULL."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")),
                      F.lit(0.0))


def band_floor(c: Column | str, width: float) -> Column:
    """Lower edge of the band of the given width holding the value, as a double."""
    w = float(width)
    x = _col(c).cast("double")
    return F.when(F.isnan(x), F.lit(float("nan"))).otherwise(
        (F.floor(x / F.lit(w)) * F.lit(w)).cast("double"))


def epoch_floor(ts: Column | str, seconds: int) -> Column:
    """Start of the UTC interval of ``seconds`` holding the instant."""
    micros = F.unix_micros(_col(ts))
    step = int(seconds) * 1_000_000
    return F.timestamp_micros(F.floor(micros / F.lit(step)).cast("long") * F.lit(step))


def is_night() -> Column:
    """True for trips whose night flag is true; false for false and NULL flags."""
    return F.col("is_night_train").eqNullSafe(True)
