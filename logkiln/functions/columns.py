"""Column builders. Each returns a Spark Column made only of built-in
expressions, so the work stays inside the JVM and whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logkiln.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_fields(value: Column | str, pattern: str = P.LINE_PATTERN) -> list[Column]:
    """The seven logcat fields of ``value``, as named columns.

    A value the pattern does not match gives empty strings and NULL pid and
    tid; a NULL value gives NULL everywhere. pid and tid that overflow a
    32-bit integer become NULL instead of failing the query.
    """
    value = _col(value)
    out = []
    for i, name in enumerate(P.LINE_FIELDS, start=1):
        field = F.regexp_extract(value, pattern, i)
        if name in ("pid", "tid"):
            field = field.try_cast("int")
        out.append(field.alias(name))
    return out


def is_parsed(level: Column | str = "level") -> Column:
    """True for rows whose line matched the logcat pattern."""
    level = _col(level)
    return level.isNotNull() & (level != F.lit(""))


def capture_start_month(file_name: Column | str) -> Column:
    """Month of the capture start stamp ``_main_yyyyMMdd`` in a file name."""
    return F.regexp_extract(_col(file_name), r"_main_\d{4}(\d{2})\d{2}", 1).try_cast("int")


def line_year(capture_year: Column | str, start_month: Column | str, date: Column | str) -> Column:
    """Year of a line: the capture year, plus one for a line whose month lies
    more than six months before the capture's start month (a January line of a
    capture that began in December)."""
    month = F.substring(_col(date), 1, 2).try_cast("int")
    rolled = (_col(start_month) - month) > F.lit(6)
    return _col(capture_year) + F.when(rolled, F.lit(1)).otherwise(F.lit(0))


def line_time(year: Column | str, date: Column | str, time: Column | str) -> Column:
    """Wall-clock time ``year-MM-dd HH:mm:ss.SSS`` without a time zone.

    NULL when the year is unknown or the date does not exist in that year
    (02-29 outside leap years). ``timestamp_ntz`` never shifts a wall-clock
    time through the session zone.
    """
    text = F.concat(F.lpad(_col(year).cast("string"), 4, "0"), F.lit("-"), _col(date),
                    F.lit(" "), _col(time))
    return text.try_cast("timestamp_ntz")


def valid_clock(time: Column | str) -> Column:
    """True for a real clock time HH:mm:ss.SSS (hours 00-23, minutes and
    seconds 00-59): exactly the times a full timestamp accepts."""
    return _col(time).rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}$")


def alpha_tokens(text: Column | str) -> Column:
    """Pieces of ``text`` between runs of Unicode white space that consist of
    letters only, in order, with case and repeats kept. NULL gives []."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(P.ALPHA_TOKEN_PATTERN), 0)


def regex_tokens(text: Column | str, pattern: str = P.NON_WORD_CLASS + "+") -> Column:
    """``text`` cut at runs matching ``pattern``, empty pieces dropped, lower-cased."""
    pieces = F.split(F.coalesce(_col(text), F.lit("")), pattern)
    return F.transform(F.filter(pieces, lambda t: t != F.lit("")), lambda t: F.lower(t))


def without_words(tokens: Column | str, words: list[str]) -> Column:
    """``tokens`` without those equal to one of ``words`` (exact, case-sensitive).

    Order and repeats of the other tokens are kept, unlike ``array_except``.
    """
    stop = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
    return F.filter(_col(tokens), lambda t: ~F.array_contains(stop, t))


def bigrams(tokens: Column | str) -> Column:
    """Each token joined to the next by one space; fewer than two tokens give []."""
    tokens = _col(tokens)
    pairs = F.zip_with(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))),
                       F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(F.size(tokens) < 2, F.array().cast("array<string>")).otherwise(pairs)


def pair_keys(text: Column | str) -> Column:
    """Keys of the successive ``key=value`` / ``key: value`` matches in ``text``."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(P.PAIR_PATTERN), 1)


def pair_values(text: Column | str) -> Column:
    """Values of the same matches as :func:`pair_keys`, in the same order."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(P.PAIR_PATTERN), 2)


def last_pairs(keys: Column | str, values: Column | str) -> Column:
    """``array<struct<key, value>>`` of the matches, one per key: a repeated
    key keeps its last value. Built without a map, so repeated keys never
    trip the session's map-key policy."""
    keys, values = _col(keys), _col(values)
    entries = F.zip_with(keys, values, lambda k, v: F.struct(k.alias("key"), v.alias("value")))
    n = F.size(keys)

    def is_last(e: Column, i: Column) -> Column:
        later = F.slice(keys, i + 2, F.greatest(n - i - 1, F.lit(0)))
        return ~F.array_contains(later, e["key"])

    return F.filter(entries, is_last)


def value_type(value: Column | str) -> Column:
    """'boolean', 'number' or 'text' for a pair value."""
    value = _col(value)
    return (F.when(F.lower(value).isin("true", "false"), F.lit("boolean"))
            .when(value.rlike(P.NUMBER_PATTERN), F.lit("number"))
            .otherwise(F.lit("text")))


def typed_value(value: Column | str) -> Column:
    """A pair value as written, booleans lower-cased."""
    value = _col(value)
    return F.when(F.lower(value).isin("true", "false"), F.lower(value)).otherwise(value)


def value_number(value: Column | str) -> Column:
    """A pair value as a double: true 1, false 0, numbers parsed (underscores
    dropped, inf and nan kept), text NULL."""
    value = _col(value)
    low = F.lower(value)
    return (F.when(low == F.lit("true"), F.lit(1.0))
            .when(low == F.lit("false"), F.lit(0.0))
            .when(value.rlike(P.NUMBER_PATTERN),
                  F.regexp_replace(value, "_", "").try_cast("double"))
            .otherwise(F.lit(None).cast("double")))


def numeric_map(pairs: Column | str) -> Column:
    """``map<string,double>`` of the numeric and boolean ones among ``pairs``."""
    numeric = F.filter(_col(pairs), lambda e: value_type(e["value"]) != F.lit("text"))
    return F.map_from_entries(
        F.transform(numeric, lambda e: F.struct(e["key"].alias("key"),
                                                value_number(e["value"]).alias("value"))))


def numeric_pairs_map(text: Column | str) -> Column:
    """:func:`numeric_map` of a message. It searches the message again for each pair;
    for many rows, make the pairs a column first."""
    return numeric_map(last_pairs(pair_keys(text), pair_values(text)))


def content_template(text: Column | str) -> Column:
    """Message with every run of ASCII digits replaced by '#'."""
    return F.regexp_replace(_col(text), "[0-9]+", "#")


def truncate_minutes(ts: Column | str, minutes: int) -> Column:
    """Start of the ``minutes``-long slot holding ``ts`` (slots start at whole
    multiples of ``minutes`` within the day, which must divide 60 or be a
    multiple of 60). Stays ``timestamp_ntz``: no session-zone shift."""
    ts = _col(ts)
    if minutes % 60 == 0:
        hours = minutes // 60
        hour = F.hour(ts) - F.hour(ts) % F.lit(hours)
        minute = F.lit(0)
    else:
        hour = F.hour(ts)
        minute = F.minute(ts) - F.minute(ts) % F.lit(minutes)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), hour, minute, F.lit(0))


def explode_rows(df, array: Column | str, alias: str, keep: list | None = None):
    """One row per element of ``array`` (rows with an empty or NULL array
    give none), as a DataFrame of ``keep`` columns plus ``alias``.

    Built on ``explode_outer`` and a NULL filter above it: a plain
    ``explode`` makes Spark infer ``size(array) > 0``, and that inferred
    filter can be pushed below a shuffle where it re-evaluates the whole
    array expression (regexes included) a second time.
    """
    keep = keep or []
    ex = df.select(*keep, F.explode_outer(_col(array)).alias(alias))
    return ex.where(F.col(alias).isNotNull())


def hour_of(ts: Column | str) -> Column:
    """Start of the hour holding ``ts``."""
    return truncate_minutes(ts, 60)
