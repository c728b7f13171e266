"""Parsing, time and exact rounding expressions.

Day boundaries and durations are computed from epoch microseconds, so the
results do not depend on ``spark.sql.session.timeZone``: a day is a UTC
calendar day and a duration is elapsed time (a 23-hour daylight-saving day
lasts 82,800 seconds).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC0 = "decimal(38,0)"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinel(c: Column | str, tokens: tuple[str, ...] = ("NULL", "")) -> Column:
    """Trimmed text, or NULL when it is one of ``tokens`` (the landing
    tables write missing values as ``'NULL'`` or an empty string)."""
    t = F.trim(_col(c))
    return F.when(t.isin(*tokens), F.lit(None).cast("string")).otherwise(t)


def parse_utc_text(c: Column | str) -> Column:
    """Parse landing time text as UTC.

    Accepts ``YYYY-MM-DD HH:MM:SS[.fff]``, the ISO ``T``/``Z`` form and a
    ``+00`` suffix, padded or not.  ``'NULL'``, empty text and NULL give NULL.
    The zone is spelled out in the text, so the session time zone plays no
    part.
    """
    t = null_sentinel(c)
    t = F.regexp_replace(t, "T", " ")
    t = F.regexp_replace(t, "(Z|[+-]00(:?00)?)$", "")
    return F.try_to_timestamp(F.concat(t, F.lit("Z")))


def int_text(c: Column | str) -> Column:
    """Trimmed text as a bigint; NULL for blanks, ``'NULL'`` and non-integers."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]{1,18}$"), t.cast("bigint"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start(d: Column | str) -> Column:
    """Epoch microseconds of UTC midnight starting date ``d``."""
    return F.unix_date(_col(d)).cast("bigint") * F.lit(MICROS_PER_DAY)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` (may be negative)."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def exact_ratio(num: Column, den: Column, scale: int = 2, times: int = 1) -> Column:
    """``round(times * num / den, scale)`` half away from zero, as a double.

    ``num`` and ``den`` must be integer valued (counts, microseconds or
    values already scaled to integers).  The quotient is formed by integer
    division of wide decimals, so ties are decided on the exact fraction and
    not on a binary approximation.  NULL when ``den`` is 0 or NULL.
    """
    n = num.cast(DEC0)
    d = den.cast(DEC0)
    a = F.abs(n) * F.lit(times * 10**scale * 2).cast(DEC0)
    b = F.nullif(F.abs(d), F.lit(0).cast(DEC0))
    q = F.call_function("div", a + b, b * F.lit(2).cast(DEC0))
    sign = F.signum(n) * F.signum(d)
    return (q.cast("double") * sign) / F.lit(float(10**scale))


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round a double half away from zero on its shortest decimal form."""
    return F.round(_col(c), scale)


def station_name(name: Column | str, station_id: Column | str) -> Column:
    """Display name of a station: its name, else ``Station <id>``."""
    return F.coalesce(
        _col(name), F.concat(F.lit("Station "), _col(station_id).cast("string"))
    )
