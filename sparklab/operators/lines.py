"""Line-oriented batch jobs: word count, log levels and weather readings over raw text lines.

Each raw line is parsed with JVM-side string functions (no Python per row):
stripped of whitespace at both ends, split on runs of whitespace, and checked
field by field. Malformed lines are dropped, or labelled with the first reason
that applies when they are kept for a quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklab.functions.joins import broadcast_if_small
from sparklab.functions.columns import col, rint_digits
from sparklab.functions.text import is_number, word_count_words, ws_tokens
from sparklab.sources.storage import materialize

# The standard log levels a line may carry in its third field.
LOG_LEVELS = ["INFO", "WARN", "ERROR", "DEBUG"]
# Fields of a weather line after its date, in order.
WEATHER_FIELDS = ["temperature", "dew_point", "wind_speed"]

_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_TIME = r"^([0-9]{2}):([0-9]{2}):([0-5][0-9])$"


def _fixed(token: Column, start: int, length: int) -> Column:
    return F.substring(token, start, length).try_cast("int")


def parse_date(token: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; NULL when malformed or not a real calendar date.

    The shape is checked once by a regular expression; the fields are then
    fixed-width substrings.
    """
    ok = token.rlike(_DATE)
    ts = F.try_make_timestamp_ntz(_fixed(token, 1, 4), _fixed(token, 6, 2), _fixed(token, 9, 2),
                                  F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, ts.cast("date"))


def parse_datetime(date_token: Column, time_token: Column) -> Column:
    """``yyyy-MM-dd`` and ``HH:mm:ss`` as a timestamp without time zone; NULL when not a real date-time."""
    ok = date_token.rlike(_DATE) & time_token.rlike(_TIME)
    ts = F.try_make_timestamp_ntz(_fixed(date_token, 1, 4), _fixed(date_token, 6, 2), _fixed(date_token, 9, 2),
                                  _fixed(time_token, 1, 2), _fixed(time_token, 4, 2), _fixed(time_token, 7, 2))
    return F.when(ok, ts)


# --- word count -----------------------------------------------------------------

def word_count(df: DataFrame, text: str = "value") -> DataFrame:
    """Count words: split on whitespace, lower-case, delete all but a-z, drop empty tokens.

    ``explode`` then a grouped count: Spark combines counts map-side before the
    shuffle, as a combiner would.
    """
    words = df.select(F.explode(word_count_words(col(text))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# --- log lines --------------------------------------------------------------------

def log_reason(value: Column, toks: Column | None = None) -> Column:
    """'blank', 'too_few_tokens', 'unknown_level' or 'ok': the first that applies.

    Pass the line's tokens (from an earlier projection of :func:`ws_tokens`)
    to split each line only once.
    """
    toks = ws_tokens(value) if toks is None else toks
    level = F.upper(F.get(toks, 2))
    return (F.when(F.size(toks) == 0, "blank")
            .when(F.size(toks) < 3, "too_few_tokens")
            .when(~F.coalesce(level.isin(LOG_LEVELS), F.lit(False)), "unknown_level")
            .otherwise("ok"))


def parse_log_lines(df: DataFrame, value: str = "value", keep: Sequence[str] | None = None,
                    levels: Sequence[str] = tuple(LOG_LEVELS)) -> DataFrame:
    """Valid lines as records: ``keep`` columns, ts, level and message.

    A line is valid when it has at least three tokens and the third,
    upper-cased, is a standard level. ts is the first two tokens as a
    date-time (NULL when not a real one); message is tokens four onward
    joined by single spaces.
    """
    keep = list(keep) if keep is not None else [c for c in df.columns if c != value]
    staged = df.select(*[col(c) for c in keep], ws_tokens(col(value)).alias("_t"))
    fields = log_fields(F.col("_t"))
    valid = staged.where((F.size("_t") >= 3) & fields["level"].isin(list(levels)))
    return valid.select(*[col(c) for c in keep], *[x.alias(name) for name, x in fields.items()])


def log_fields(toks: Column) -> dict[str, Column]:
    """ts, level and message of a valid line's tokens."""
    message = F.array_join(F.slice(toks, 4, F.greatest(F.size(toks) - 3, F.lit(1))), " ")
    return {"ts": parse_datetime(F.get(toks, 0), F.get(toks, 1)), "level": F.upper(F.get(toks, 2)),
            "message": F.coalesce(message, F.lit(""))}


def log_level_counts(records: DataFrame, digits: int = 1) -> DataFrame:
    """Lines per level with each level's percent of all valid lines (half to even)."""
    per = records.groupBy("level").agg(F.count(F.lit(1)).alias("count"))
    return with_percent(per, digits)


def with_percent(per: DataFrame, digits: int = 1) -> DataFrame:
    """Add each level's percent of the total count, rounded half to even."""
    # At most one row per standard level: the total is a window over those few rows.
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    pct = F.lit(100.0) * F.col("count") / total
    return per.withColumn("percent", rint_digits(pct, digits))


def first_arrivals(df: DataFrame, keys: Sequence[str], arrival: str) -> DataFrame:
    """One row per identity with its earliest arrival; re-deliveries are dropped.

    Grouped by the full identity, so a host holding a large share of the lines
    is still spread over many tasks.
    """
    others = [c for c in df.columns if c not in keys and c != arrival]
    packed = F.struct(*[col(c) for c in others])
    # Earliest arrival first; equal arrival times fall back to the row contents, so the pick is deterministic.
    order = F.struct(col(arrival), *[col(c) for c in others])
    g = df.groupBy(*[col(k) for k in keys]).agg(F.min(col(arrival)).alias("_first"),
                                                 F.min_by(packed, order).alias("_r"))
    return g.select(*[col(k) for k in keys], *[F.col(f"_r.`{c}`").alias(c) for c in others],
                    F.col("_first").alias(arrival))


def incidents(records: DataFrame, by: str, time: str = "ts", quiet_minutes: int = 30) -> DataFrame:
    """``(by, start_time, end_time, errors)``: runs of records in which no two neighbours lie more than ``quiet_minutes`` apart.

    Records within one slot of that length always belong together, so they are combined before the
    shuffle, and ordering the slots of a busy host costs as much as its time span has slots.
    """
    t = F.col(time)
    minute = F.unix_date(F.to_date(t)).cast("long") * 1440 + F.hour(t) * 60 + F.minute(t)
    slots = records.groupBy(col(by).alias(by), F.floor(minute / quiet_minutes).alias("_slot")).agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"), F.count("*").alias("_n"))
    window = Window.partitionBy(by).orderBy("_slot")
    starts = F.col("_first") > F.lag("_last").over(window) + F.expr(f"INTERVAL {int(quiet_minutes)} MINUTES")
    numbered = slots.withColumn("_new", F.coalesce(starts.cast("int"), F.lit(0))).withColumn("_incident", F.sum("_new").over(window))
    return numbered.groupBy(by, "_incident").agg(
        F.min("_first").alias("start_time"), F.max("_last").alias("end_time"), F.sum("_n").alias("errors")).drop("_incident")


# --- weather lines ----------------------------------------------------------------

def weather_reason(value: Column, toks: Column | None = None) -> Column:
    """'blank', 'too_few_tokens', 'bad_number' or 'ok': the first that applies (tokens as in :func:`log_reason`)."""
    toks = ws_tokens(value) if toks is None else toks
    nums = [F.get(toks, i) for i in (1, 2, 3)]
    good = F.coalesce(is_number(nums[0]) & is_number(nums[1]) & is_number(nums[2]), F.lit(False))
    return (F.when(F.size(toks) == 0, "blank")
            .when(F.size(toks) < 4, "too_few_tokens")
            .when(~good, "bad_number")
            .otherwise("ok"))


def parse_measurements(df: DataFrame, value: str = "value", keep: Sequence[str] | None = None,
                       fields: Sequence[str] = tuple(WEATHER_FIELDS)) -> DataFrame:
    """Valid lines as typed readings: ``keep`` columns, day and the three fields.

    A line needs at least four tokens and tokens two to four must all be
    numbers; one bad number drops the whole line, extra tokens are ignored.
    """
    keep = list(keep) if keep is not None else [c for c in df.columns if c != value]
    toks = ws_tokens(col(value))
    staged = df.select(*[col(c) for c in keep], toks.alias("_t"))
    nums = [F.get(F.col("_t"), i + 1) for i in range(len(fields))]
    good = F.lit(True)
    for n in nums:
        good = good & is_number(n)
    valid = staged.where((F.size("_t") >= len(fields) + 1) & good)
    return valid.select(*[col(c) for c in keep], *[x.alias(name) for name, x in weather_fields(F.col("_t"), fields).items()])


def weather_fields(toks: Column, fields: Sequence[str] = tuple(WEATHER_FIELDS)) -> dict[str, Column]:
    """The day and the measured fields of a valid line's tokens."""
    return {"day": parse_date(F.get(toks, 0)), **{f: F.get(toks, i + 1).try_cast("double") for i, f in enumerate(fields)}}


def repaired_measurements(df: DataFrame, by: str, order: str, value: str = "value",
                          fields: Sequence[str] = tuple(WEATHER_FIELDS)) -> DataFrame:
    """``(by, order, day, fields..., gaps)`` of the lines with a real date and enough tokens, unreadable fields filled.

    A gap takes the mean of the nearest readable values before and after it, by day and ``order``, or the
    only one there is. Neighbours are looked for within a month first. One row for each month then tells what the
    months around it end and begin with, so a station with very many lines is spread over many tasks.
    """
    toks = df.select(col(by).alias(by), col(order).alias(order), ws_tokens(col(value)).alias("_t")).where(F.size("_t") > len(fields))
    read = [F.when(is_number(F.get("_t", F.lit(i + 1))), F.get("_t", F.lit(i + 1)).try_cast("double")).alias(f) for i, f in enumerate(fields)]
    dated = materialize(toks.select(by, order, parse_date(F.get("_t", F.lit(0))).alias("day"), *read).where("day IS NOT NULL"))
    # The rows are shuffled by month once, for the windows, the ends of the months and the join alike. The month is one
    # column together with its station, since a NULL station then equals itself in the join.
    month = F.struct(col(by).alias("by"), F.trunc("day", "month").alias("start"))
    rows = dated.select(month.alias("_month"), order, "day", *fields).repartition("_month")
    place = lambda f: F.when(F.col(f).isNotNull(), F.struct("day", order))
    ends = rows.groupBy("_month").agg(*[x for f in fields for x in (
        F.min_by(f, place(f)).alias(f"_first_{f}"), F.max_by(f, place(f)).alias(f"_last_{f}"))])
    by_month, in_month = Window.partitionBy("_month.by").orderBy("_month.start"), Window.partitionBy("_month").orderBy("day", order)
    # A frame that reaches to the end of the group would be read anew for every row; these take one pass.
    previous = lambda f: F.expr(f"lag(`{f}`) IGNORE NULLS")
    following = lambda f: F.expr(f"lead(`{f}`) IGNORE NULLS")
    around = ends.select("_month", *[x for f in fields for x in (
        previous(f"_last_{f}").over(by_month).alias(f"_before_{f}"), following(f"_first_{f}").over(by_month).alias(f"_after_{f}"))])
    beside = rows.select("*", *[x for f in fields for x in (
        previous(f).over(in_month).alias(f"_previous_{f}"), following(f).over(in_month).alias(f"_following_{f}"))])

    def filled(f: str) -> Column:
        before, after = F.coalesce(f"_previous_{f}", f"_before_{f}"), F.coalesce(f"_following_{f}", f"_after_{f}")
        return F.coalesce(F.col(f), (before + after) / 2, before, after).alias(f)

    gaps = sum((F.col(f).isNull().cast("int") for f in fields), F.lit(0))
    return beside.join(around, "_month").select(F.col("_month.by").alias(by), order, "day", *[filled(f) for f in fields], gaps.alias("gaps"))


def measurement_anomalies(readings: DataFrame, keep: Sequence[str], by: Sequence[str], limit: float = 3.0) -> DataFrame:
    """``(keep..., field, value, zscore)`` of the measured values more than ``limit`` sample standard deviations from their group's mean.

    ``by`` are columns of ``readings``; groups without spread have no such values. A group's statistics are
    combined before the shuffle and joined back to its readings, by broadcast unless there are very many groups.
    """
    x = [F.col(f) for f in WEATHER_FIELDS]
    stats = readings.groupBy(*[col(b) for b in by]).agg(
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(x)], *[F.stddev_samp(c).alias(f"_s{i}") for i, c in enumerate(x)])
    scores = F.array(*[F.struct(F.lit(f).alias("field"), x[i].alias("value"), F.try_divide(x[i] - F.col(f"_m{i}"), F.col(f"_s{i}")).alias("zscore"))
                       for i, f in enumerate(WEATHER_FIELDS)])
    return (readings.join(broadcast_if_small(stats), list(by))
            .select(*[col(c) for c in keep], F.inline(F.filter(scores, lambda s: F.abs(s["zscore"]) > limit))))


def rolling_averages(readings: DataFrame, by: str, days: int = 7) -> DataFrame:
    """``(by, day, field, value, days, average)``: each day's mean and the plain mean of the daily means over a window of calendar days."""
    daily = readings.groupBy(by, "day").agg(*[F.avg(f).alias(f) for f in WEATHER_FIELDS])
    window = Window.partitionBy(by).orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"), F.count(F.lit(1)).over(window).cast("int").alias("days"),
                              F.avg(f).over(window).alias("average")) for f in WEATHER_FIELDS])
    return daily.withColumn("_rows", rows).select(by, "day", F.inline("_rows"))


def measurement_averages(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """mean, count, min and max of each field (per group), from one wide aggregate."""
    aggs = []
    for i, f in enumerate(WEATHER_FIELDS):
        x = F.col(f)
        aggs += [F.avg(x).alias(f"_m{i}"), F.count(x).alias(f"_c{i}"), F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    wide = readings.groupBy(*[col(b) for b in by]).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"_m{i}").alias("mean"), F.col(f"_c{i}").alias("count"),
                 F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
        for i, f in enumerate(WEATHER_FIELDS)
    ])
    out = wide.select(*[col(b) for b in by], F.inline(rows))
    if by:
        out = out.where(F.col("count") > 0)
    return out
