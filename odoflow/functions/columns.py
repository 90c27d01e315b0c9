"""Column expressions shared by the metric operators.

All are built-in Spark expressions, so they run inside whole-stage codegen on
the executors; none needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from odoflow.session import as_micros, as_utc

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000

# Status texts that mean a finished trip, after trimming and lower-casing; the
# second is a misspelling the app has stored.
COMPLETED_STATUSES = ("completed", "complated")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(as_of) -> Column:
    """A UTC timestamp literal (compared against stored columns, so it pushes down)."""
    return F.lit(as_utc(as_of))


def days_before(as_of, days: float) -> Column:
    """The instant ``days`` x 24 hours before ``as_of``."""
    return F.timestamp_micros(F.lit(as_micros(as_of) - int(round(days * MICROS_PER_DAY))))


def hours_before(as_of, hours: float) -> Column:
    return F.timestamp_micros(F.lit(as_micros(as_of) - int(round(hours * 3_600_000_000))))


def since(ts, as_of, days: float) -> Column:
    """Lookback predicate ``ts >= as_of - days`` with an open upper end."""
    return col(ts) >= days_before(as_of, days)


def between_days(ts, as_of, start_days: float, end_days: float) -> Column:
    """Half-open lookback range: ``as_of - start_days <= ts < as_of - end_days``."""
    return (col(ts) >= days_before(as_of, start_days)) & (col(ts) < days_before(as_of, end_days))


def coerce_numeric(c, default: float | None = None, lower: float | None = None) -> Column:
    """A number from text or a number: unparseable and NaN become null, then ``default``; optional lower clip."""
    value = F.nanvl(col(c).try_cast("double"), F.lit(None).cast("double"))
    if default is not None:
        value = F.coalesce(value, F.lit(float(default)))
    if lower is not None:
        value = F.when(value < lower, F.lit(float(lower))).otherwise(value)
    return value


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def is_blank(c) -> Column:
    """True for null, empty or white-space-only text."""
    return col(c).isNull() | (strip_ws(c) == "")


def trip_distance(mode: str = "default") -> Column:
    """Trip miles.

    ``default``: actual_distance, else mileage, else 0.
    ``nonzero``: actual_distance unless null or 0, else mileage (may be null).
    ``stored``: actual_distance, else mileage, null when both are (SQL sums).
    """
    actual, mileage = F.col("actual_distance"), F.col("mileage")
    if mode == "default":
        return F.coalesce(actual, mileage, F.lit(0.0))
    if mode == "nonzero":
        return F.coalesce(F.nullif(actual, F.lit(0.0)), mileage)
    if mode == "stored":
        return F.coalesce(actual, mileage)
    raise ValueError(f"unknown distance mode {mode!r}")


def minutes_between(start, end) -> Column:
    """Fractional minutes from ``start`` to ``end`` (null if either is null)."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / MICROS_PER_MINUTE


def trip_duration(mode: str = "positive") -> Column:
    """Trip minutes from start_time to end_time.

    ``positive``: null unless above 0. ``signed``: zero and negatives kept.
    """
    minutes = minutes_between("start_time", "end_time")
    if mode == "positive":
        return F.when(minutes > 0, minutes)
    if mode == "signed":
        return minutes
    raise ValueError(f"unknown duration mode {mode!r}")


def status_norm() -> Column:
    """Trimmed, lower-cased status; ``unknown`` for null."""
    return F.coalesce(F.lower(strip_ws("status")), F.lit("unknown"))


def is_completed() -> Column:
    return F.lower(strip_ws("status")).isin(*COMPLETED_STATUSES) & F.col("status").isNotNull()


def elapsed_days(ts, as_of) -> Column:
    """Whole 24-hour periods from ``ts`` to ``as_of``, floored (negative for later ts)."""
    return F.floor((F.lit(as_micros(as_of)) - F.unix_micros(col(ts))) / MICROS_PER_DAY).cast("bigint")


def days_between(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored."""
    return F.floor((F.unix_micros(col(end)) - F.unix_micros(col(start))) / MICROS_PER_DAY).cast("bigint")


def round_half_even(c, places: int) -> Column:
    """Round half to even at ``places`` decimals (scale, round to integer, unscale)."""
    scale = 10.0 ** places
    return F.rint(col(c) * scale) / scale


def exact_sum(c) -> Column:
    """Sum that does not depend on the order rows are added in, as a decimal.

    Each value is split into whole units and millionths, and both parts are
    summed as longs (exact integer sums that keep Spark's hash aggregate and
    map-side partial aggregation); the total is then rebuilt as a decimal, so
    rounding it is exact. Values are taken to 6 decimal places; NaN counts as null.
    """
    v = F.nanvl(col(c).cast("double"), F.lit(None).cast("double"))
    whole = F.floor(v)
    micros = F.rint((v - whole) * 1_000_000).cast("long")
    return (
        F.sum(whole.cast("long")).cast("decimal(38,6)")
        + F.sum(micros).cast("decimal(38,6)") / F.lit(1_000_000)
    ).cast("decimal(38,6)")


def round_decimal(c, places: int) -> Column:
    """Round a decimal half to even at ``places`` decimals and return a double."""
    return F.bround(col(c), places).cast("double")


def rounded_mean(total, count, places: int) -> Column:
    """A decimal total / count, rounded once, half to even, as a double."""
    return round_decimal(col(total).cast("decimal(24,6)") / col(count).cast("decimal(12,0)"), places)


def safe_pct(num, den) -> Column:
    """100 * num / den, and 0 when den is 0 or null."""
    return F.coalesce(F.try_divide(col(num) * 100.0, col(den)), F.lit(0.0))


def safe_ratio(num, den) -> Column:
    """num / den, and 0 when den is 0 or null."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den)), F.lit(0.0))


def utc_date(ts) -> Column:
    return F.to_date(col(ts))


def week_start(ts) -> Column:
    """Monday on or before the UTC date of ``ts``."""
    return F.to_date(F.date_trunc("week", col(ts)))


def month_start(ts) -> Column:
    return F.trunc(F.to_date(col(ts)), "month")


def weekday_name(ts) -> Column:
    """Full English weekday name."""
    return F.date_format(col(ts), "EEEE")


def weekday_number(ts) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(col(ts)) + 1).cast("int")


def calendar_parts(ts) -> Column:
    """UTC date, hour, full weekday name, full month name and ISO week of ``ts``, as a struct."""
    t = col(ts)
    return F.struct(
        F.to_date(t).alias("date"), F.hour(t).alias("hour"), F.date_format(t, "EEEE").alias("weekday"),
        F.date_format(t, "MMMM").alias("month"), F.weekofyear(t).alias("iso_week"),
    )


PERIOD_UNITS = ("hour", "day", "week", "month")


def period_bucket(ts, unit: str) -> Column:
    """Start of the UTC hour, day, Monday week or month holding ``ts``."""
    if unit not in PERIOD_UNITS:
        raise ValueError(f"unit must be one of {PERIOD_UNITS}")
    return F.date_trunc(unit, col(ts))


def period_bucket_label(ts, unit: str) -> Column:
    """Label of a period: 'yyyy-MM-dd HH:00', 'yyyy-MM-dd', 'Week of yyyy-MM-dd' or 'yyyy-MM'."""
    start = period_bucket(ts, unit)
    if unit == "hour":
        return F.date_format(start, "yyyy-MM-dd HH:00")
    if unit == "week":
        return F.concat(F.lit("Week of "), F.date_format(start, "yyyy-MM-dd"))
    if unit == "month":
        return F.date_format(start, "yyyy-MM")
    return F.date_format(start, "yyyy-MM-dd")


def title_case(c) -> Column:
    """Upper-case each letter that follows a non-letter, lower-case the others.

    The text is split into runs of cased letters and runs of anything else;
    ``initcap`` on a letter run upper-cases its first letter only.
    """
    runs = F.regexp_extract_all(col(c), F.lit(r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def humanize_label(c) -> Column:
    """Underscores to spaces, outer white space removed, title case."""
    return title_case(strip_ws(F.regexp_replace(col(c), "_", " ")))


def short_place_name(c, n: int) -> Column:
    """Text before the first comma; with no comma, the first n characters plus '...'."""
    text = col(c)
    return F.when(text.contains(","), F.substring_index(text, ",", 1)).otherwise(
        F.concat(F.substring(text, 1, n), F.lit("..."))
    )


def text_before_comma(c) -> Column:
    return F.substring_index(col(c), ",", 1)


def user_display(full_name, user_id, blank_names: bool = True) -> Column:
    """Display name: the name, else the first 8 id characters plus '...', else 'Unknown User'.

    With ``blank_names`` a blank name also falls back; otherwise only a null one.
    """
    name, uid = col(full_name), col(user_id)
    usable_name = ~is_blank(name) if blank_names else name.isNotNull()
    usable_id = uid.isNotNull() & (uid != "")
    return (
        F.when(usable_name, name)
        .when(usable_id, F.concat(F.substring(uid, 1, 8), F.lit("...")))
        .otherwise(F.lit("Unknown User"))
    )


def dash_if_missing(c) -> Column:
    """'-' for null or empty text."""
    return F.when(col(c).isNull() | (col(c) == ""), F.lit("-")).otherwise(col(c))


def experiment_label(name, variant) -> Column:
    """'-' for a blank name; 'name (variant)' with a non-blank variant; else the name."""
    return (
        F.when(is_blank(name), F.lit("-"))
        .when(~is_blank(variant), F.concat(col(name), F.lit(" ("), col(variant), F.lit(")")))
        .otherwise(col(name))
    )


def format_duration(minutes) -> Column:
    """'N/A' for null, '<1m' below one minute, '{h}h {m}m' or '{m}m'."""
    m = col(minutes)
    hours = F.floor(m / 60)
    mins = F.floor(F.pmod(m, F.lit(60.0)))
    return (
        F.when(m.isNull(), F.lit("N/A"))
        .when((m > 0) & (m < 1), F.lit("<1m"))
        .when(hours > 0, F.format_string("%dh %dm", hours, mins))
        .otherwise(F.format_string("%dm", mins))
    )


def format_compact_number(x) -> Column:
    """One decimal plus B, M or K from 1e9, 1e6 or 1e3 up; else no decimals."""
    v = col(x)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v >= 1e9, F.format_string("%.1fB", round_half_even(v / 1e9, 1)))
        .when(v >= 1e6, F.format_string("%.1fM", round_half_even(v / 1e6, 1)))
        .when(v >= 1e3, F.format_string("%.1fK", round_half_even(v / 1e3, 1)))
        .otherwise(F.format_string("%.0f", F.rint(v)))
    )


def period_label(days) -> Column:
    """Label of a lookback length in days."""
    d = col(days)
    return (
        F.when(d == 1, "Today").when(d == 7, "Last Week").when(d == 30, "Last Month")
        .when(d == 90, "Last Quarter").when(d == 365, "Last Year")
        .otherwise(F.concat(F.lit("Last "), d.cast("string"), F.lit(" Days")))
    )


def period_change(current, previous) -> Column:
    """Growth of current over previous in percent; 100 from 0 to positive, else 0."""
    cur, prev = col(current).cast("double"), col(previous).cast("double")
    return (
        F.when(prev > 0, (cur - prev) * 100.0 / prev)
        .when(cur > 0, F.lit(100.0))
        .otherwise(F.lit(0.0))
    )


def period_change_record(current, previous) -> Column:
    """Both values, absolute change, percent change rounded to 0.1, and trend from the unrounded percent."""
    pct = period_change(current, previous)
    return F.struct(
        col(current).alias("current"), col(previous).alias("previous"),
        (col(current) - col(previous)).alias("change_absolute"),
        round_half_even(pct, 1).alias("change_percent"),
        F.when(pct > 0, "up").when(pct < 0, "down").otherwise("stable").alias("trend"),
    )


def parse_mixed_timestamp(c) -> Column:
    """ISO-8601 text with any fraction length and optional offset to a UTC instant.

    Text without an offset is read as UTC; text without a date part, or that
    does not parse, gives null.
    """
    text = strip_ws(c)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(F.regexp_replace(text, " ", "T")))
