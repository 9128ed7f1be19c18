"""Clock, offset and epoch expressions.

Offsets are seconds as DOUBLE; instants are TIMESTAMP_NTZ. Arithmetic on instants
goes through ``timestamp_add``/``timestamp_diff`` so no time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from actigrid.functions.text import collapse_spaces

# Relative time text: S, M:S or H:M:S whole-number fields, optional fraction after '.', ',' or ';'.
OFFSET_PATTERN = r"^[0-9]+(:[0-9]+){0,2}([.,;][0-9]+)?$"
# Clock text: hours, minutes, optional seconds, optional AM/PM marker after one space.
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?( ([AP]M))?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_offset(c) -> Column:
    """Relative time text to seconds (DOUBLE); anything unreadable is NULL.

    '7;25' -> 7.25, '02:03,5' -> 123.5, '1:02:03.5' -> 3723.5. Hours are unbounded.
    """
    t = F.trim(_col(c))
    ok = t.rlike(OFFSET_PATTERN)
    whole = F.regexp_extract(t, r"^([0-9:]+)", 1)
    frac = F.regexp_extract(t, r"[.,;]([0-9]+)$", 1)
    base60 = F.aggregate(
        F.split(whole, ":"),
        F.lit(0).cast("decimal(38,0)"),
        lambda acc, x: (acc * 60 + x.try_cast("decimal(38,0)")).cast("decimal(38,0)"),
    )
    # Whole seconds and fraction are joined as decimal text so the double is correctly rounded.
    text = F.concat(base60.cast("string"), F.lit("."), F.when(frac != "", frac).otherwise(F.lit("0")))
    return F.when(ok, text.cast("double"))


def parse_clock_seconds(c) -> Column:
    """Clock text to seconds after midnight, or NULL.

    Read in order as 12-hour with seconds, 12-hour without, 24-hour with seconds,
    24-hour without. White space is collapsed first and AM/PM may be any case.
    """
    t = F.upper(collapse_spaces(_col(c)))
    m = t.rlike(CLOCK_PATTERN)
    h = F.regexp_extract(t, CLOCK_PATTERN, 1).cast("int")
    mi = F.regexp_extract(t, CLOCK_PATTERN, 2).cast("int")
    s_txt = F.regexp_extract(t, CLOCK_PATTERN, 4)
    s = F.when(s_txt != "", s_txt.cast("int")).otherwise(F.lit(0))
    ampm = F.regexp_extract(t, CLOCK_PATTERN, 6)
    hour = (
        F.when(ampm == "", F.when(h <= 23, h))
        .when((h >= 1) & (h <= 12), (h % 12) + F.when(ampm == "PM", 12).otherwise(0))
    )
    ok = m & hour.isNotNull() & (mi <= 59) & (s <= 59)
    return F.when(ok, hour * 3600 + mi * 60 + s)


def add_seconds(ts, seconds) -> Column:
    """ts + seconds (DOUBLE or BIGINT), to the microsecond."""
    micros = F.round(_col(seconds).cast("double") * 1_000_000).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, _col(ts))


def seconds_between(start, end) -> Column:
    """Whole seconds from start to end (end - start), truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def epoch_zero() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ (the origin for whole-second arithmetic)."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 (floored), as BIGINT."""
    micros = F.timestamp_diff("MICROSECOND", epoch_zero(), _col(ts))
    return F.floor(micros / 1_000_000).cast("bigint")


def from_epoch_seconds(seconds) -> Column:
    """Inverse of :func:`epoch_seconds`."""
    return F.timestamp_add("SECOND", _col(seconds).cast("bigint"), epoch_zero())


def floor_to_second(ts) -> Column:
    """Drop the fraction of a second."""
    return from_epoch_seconds(epoch_seconds(ts))


def snap_to_epoch_ts(ts, width: int = 30) -> Column:
    """Snap to the nearest ``width``-second boundary, halves rounding up.

    With 30 s epochs, seconds 0-14 go to :00, 15-44 to :30 and 45-59 to the next minute.
    """
    s = epoch_seconds(ts)
    half = width // 2
    return from_epoch_seconds(F.floor((s + half) / width) * width)


def format_hms(seconds) -> Column:
    """H:MM:SS.ff after rounding to hundredths half-to-even; hours unpadded and unbounded."""
    hundredths = F.bround(_col(seconds).cast("decimal(38,6)") * 100, 0).cast("bigint")
    whole = F.floor(hundredths / 100).cast("bigint")
    return F.format_string(
        "%d:%02d:%02d.%02d",
        F.floor(whole / 3600),
        F.floor(whole / 60) % 60,
        whole % 60,
        hundredths % 100,
    )


def format_hms_key(seconds) -> Column:
    """H:MM:SS with the fraction truncated (join-key form)."""
    whole = F.floor(_col(seconds)).cast("bigint")
    return F.format_string("%d:%02d:%02d", F.floor(whole / 3600), F.floor(whole / 60) % 60, whole % 60)


# Date-time text 'YYYY-MM-DD HH:MM:SS' with an optional fraction of up to six digits.
ISO_DATETIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?$"
# Day text 'MM/DD/YYYY' and clock text 'HH:MM:SS'.
US_DAY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
CLOCK_24_PATTERN = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"


def _ntz(year, month, day, hour, minute, second) -> Column:
    return F.try_make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"), hour.cast("int"), minute.cast("int"),
        second.cast("int"),
    )


def parse_iso_datetime(c, strict: bool = True) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.ffffff]' to TIMESTAMP_NTZ without any time zone; NULL for an
    impossible date or time.

    The text is cast directly to a zone-less timestamp (no per-field extraction). With
    ``strict`` the shape is checked first, so other forms the cast would accept (a date
    alone, a 'T' separator) give NULL too.
    """
    t = F.trim(_col(c))
    parsed = t.try_cast("timestamp_ntz")
    return F.when(t.rlike(ISO_DATETIME_PATTERN), parsed) if strict else parsed


def parse_day_and_clock(day, clock) -> Column:
    """'MM/DD/YYYY' plus 'HH:MM:SS' to TIMESTAMP_NTZ; NULL for other shapes or impossible values."""
    d, k = F.trim(_col(day)), F.trim(_col(clock))
    ok = d.rlike(US_DAY_PATTERN) & k.rlike(CLOCK_24_PATTERN)
    return F.when(
        ok,
        _ntz(
            F.regexp_extract(d, US_DAY_PATTERN, 3), F.regexp_extract(d, US_DAY_PATTERN, 1), F.regexp_extract(d, US_DAY_PATTERN, 2),
            F.regexp_extract(k, CLOCK_24_PATTERN, 1), F.regexp_extract(k, CLOCK_24_PATTERN, 2), F.regexp_extract(k, CLOCK_24_PATTERN, 3),
        ),
    )
