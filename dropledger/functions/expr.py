"""Column expressions shared by the reports.

All are Spark built-ins, so they stay inside whole-stage code generation.
Spark runs with ANSI semantics, so every ratio goes through ``try_divide``
(a zero denominator gives null instead of an error).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Full portal company id: a slug of up to 24 characters, a dash, then at least
# ten base-36 characters of creation time and randomness.
FULL_ID_PATTERN = r"^[a-z0-9]{1,24}-[a-z0-9]{10,}$"

# Clock-text duration ``[-]H+:MM:SS``; minutes and seconds below 60.
CLOCK_TEXT_PATTERN = r"^(-?)([0-9]+):([0-5][0-9]):([0-5][0-9])$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _q(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


# Helpers given a column *name* build their expression from one SQL string
# (one call into the JVM instead of one per expression node); given a Column
# they compose it with the DataFrame API.

def flag_sum(c) -> Column:
    """SUM of a 0/1 flag where null counts as 0 (0, not null, on empty input)."""
    if isinstance(c, str):
        return F.expr(f"CAST(coalesce(sum(coalesce({_q(c)}, 0)), 0) AS BIGINT)")
    return F.coalesce(F.sum(F.coalesce(c, F.lit(0))), F.lit(0)).cast("bigint")


def count_when(pred: Column) -> Column:
    """Rows where ``pred`` (a Column or a SQL condition) is true, 0 on empty input."""
    if isinstance(pred, str):
        return F.expr(f"CAST(coalesce(sum(CASE WHEN {pred} THEN 1 ELSE 0 END), 0) AS BIGINT)")
    return F.coalesce(F.sum(F.when(pred, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def ratio(a, b) -> Column:
    """a / b as DOUBLE, null when b is 0 or null."""
    return F.try_divide(col_(a).cast("double"), col_(b).cast("double"))


def round_half_up(c, scale: int) -> Column:
    """Half-up rounding; done in DECIMAL so binary artefacts of doubles do not decide ties."""
    return F.round(col_(c).cast("decimal(38,10)"), scale)


def pct(a, b) -> Column:
    """round(100·a/b, 2) half-up as DOUBLE for counts a and b, null when b is 0.

    The hundredths are found in whole numbers, so no rounding comes before the last."""
    whole_a, whole_b = col_(a).cast("decimal(20,0)"), F.nullif(col_(b).cast("decimal(20,0)"), F.lit(0))
    doubled = whole_a * 20000 + whole_b
    return F.floor((doubled - doubled % (whole_b * 2)) / (whole_b * 2)).cast("double") / 100


def mean_of(sum_col, cnt_col) -> Column:
    """Mean from a sum/count pair, null when the count is 0."""
    if isinstance(sum_col, str) and isinstance(cnt_col, str):
        return F.expr(f"try_divide(CAST({_q(sum_col)} AS DOUBLE), CAST({_q(cnt_col)} AS DOUBLE))")
    return F.try_divide(col_(sum_col).cast("double"), col_(cnt_col).cast("double"))


def avg_double(c) -> Column:
    """Mean of non-null values as DOUBLE (null when there are none)."""
    if isinstance(c, str):
        return F.expr(f"CAST(CAST(sum({_q(c)}) AS DOUBLE) / nullif(count({_q(c)}), 0) AS DOUBLE)")
    return (F.sum(col_(c)).cast("double") / F.nullif(F.count(col_(c)), F.lit(0))).cast("double")


def seconds_to_days(c) -> Column:
    if isinstance(c, str):
        return F.expr(f"CAST(round(CAST({_q(c)} / {SECONDS_PER_DAY} AS DECIMAL(38,10)), 2) AS DOUBLE)")
    return round_half_up(c / SECONDS_PER_DAY, 2).cast("double")


def seconds_to_hours(c) -> Column:
    if isinstance(c, str):
        return F.expr(f"CAST(round(CAST({_q(c)} / {SECONDS_PER_HOUR} AS DECIMAL(38,10)), 2) AS DOUBLE)")
    return round_half_up(c / SECONDS_PER_HOUR, 2).cast("double")


def wall_seconds(t) -> Column:
    """Seconds since 1970 as a wall clock shows them, whatever the session's time zone."""
    t = col_(t)
    clock = F.hour(t) * SECONDS_PER_HOUR + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t)
    return F.unix_date(F.to_date(t)).cast("bigint") * SECONDS_PER_DAY + clock


def week_start(d) -> Column:
    """Monday on or before the calendar date of ``d``."""
    if isinstance(d, str):
        return F.expr(f"to_date(date_trunc('week', {_q(d)}))")
    return F.to_date(F.date_trunc("week", col_(d)))


def week_label(start) -> Column:
    """'dd MMM - dd MMM yy' for a week starting ``start``; the year is the end's."""
    if isinstance(start, str):
        q = _q(start)
        return F.expr(
            f"concat(date_format({q}, 'dd MMM'), ' - ', date_format(date_add({q}, 6), 'dd MMM'), ' ', "
            f"date_format(date_add({q}, 6), 'yy'))"
        )
    s = start
    e = F.date_add(s, 6)
    return F.concat(
        F.date_format(s, "dd MMM"), F.lit(" - "), F.date_format(e, "dd MMM"), F.lit(" "), F.date_format(e, "yy")
    )


def month_key(year, month) -> Column:
    return F.format_string("%04d-%02d", col_(year), col_(month))


def month_label(year, month) -> Column:
    """English 'Mon YYYY'."""
    return F.date_format(F.make_date(col_(year), col_(month), F.lit(1)), "MMM yyyy")


def squash(c) -> Column:
    """Lower case with everything but a-z and 0-9 removed."""
    return F.regexp_replace(F.lower(col_(c)), "[^a-z0-9]", "")


def clock_text_seconds(c) -> Column:
    """'[-]H+:MM:SS' text to signed seconds; anything else (or null) gives null."""
    text = col_(c)
    ok = text.rlike(CLOCK_TEXT_PATTERN)
    sign = F.when(F.regexp_extract(text, CLOCK_TEXT_PATTERN, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(text, CLOCK_TEXT_PATTERN, 2).cast("decimal(38,0)")
    minutes = F.regexp_extract(text, CLOCK_TEXT_PATTERN, 3).cast("bigint")
    seconds = F.regexp_extract(text, CLOCK_TEXT_PATTERN, 4).cast("bigint")
    total = sign * (hours * 3600 + minutes * 60 + seconds)
    return F.when(ok, total.try_cast("bigint"))


def clock_text_unreadable(c) -> Column:
    """True for non-null texts that are not readable clock durations."""
    text = col_(c)
    return text.isNotNull() & clock_text_seconds(text).isNull()


def human_duration(seconds) -> Column:
    """Short text for a duration, sign dropped: sec under 90 s, min under 90 min,
    hours under two days, else days."""
    s = F.abs(col_(seconds).cast("double"))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < 90, F.concat(round_half_up(s, 0).cast("bigint").cast("string"), F.lit(" sec")))
        .when(s < 5400, F.concat(round_half_up(s / 60, 0).cast("bigint").cast("string"), F.lit(" min")))
        .when(s < 172800, F.concat(round_half_up(s / 3600, 1).cast("decimal(38,1)").cast("string"), F.lit(" hours")))
        .otherwise(F.concat(round_half_up(s / 86400, 1).cast("decimal(38,1)").cast("string"), F.lit(" days")))
    )


# Portal ids carry their creation time: base-36 milliseconds since the epoch in
# the first 8 characters after the dash.  Readings before 2020-01-01 (UTC) or
# more than a day in the future are not creation times.
ID_TIME_EARLIEST_MS = 1_577_836_800_000
MS_PER_DAY = 86_400_000


def id_created_on(company_id) -> Column:
    """UTC date a portal id was made, read from the id; null when it holds none."""
    cid = col_(company_id)
    digits = F.substring(F.substring_index(cid, "-", -1), 1, 8)
    millis = F.conv(digits, 36, 10).try_cast("bigint")
    ok = (
        (F.instr(cid, "-") > 0)
        & (F.length(digits) > 0)
        & (millis >= F.lit(ID_TIME_EARLIEST_MS))
        & (millis <= F.unix_millis(F.current_timestamp()) + F.lit(MS_PER_DAY))
    )
    return F.when(ok, F.date_from_unix_date(F.floor(millis / MS_PER_DAY).cast("int")))


def non_blank(c) -> Column:
    return col_(c).isNotNull() & (col_(c) != "")
