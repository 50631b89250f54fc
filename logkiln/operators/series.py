"""Volume series and burst flags.

A series is a table of counts ordered by time (and, for the global series,
by level within an hour). Lags and rolling statistics are row-based windows
over that order. A window with no partition key would run in one task, so
:func:`rolling_features` cuts the ordered series into fixed-size blocks,
copies the few rows each block needs from its predecessor, and runs the
window per block. The answer equals the single global window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions import columns as C
from logkiln.storage import cut_lineage

DEFAULT_BLOCK_ROWS = 1_000_000


def level_time_counts(timed: DataFrame, minutes: int = 60, ts: str = "line_time",
                      by: Sequence[str] = ()) -> DataFrame:
    """Lines per time slot (default one hour) and level; empty slots give no row."""
    return (timed.groupBy(*by, C.truncate_minutes(ts, minutes).alias("hour"), "level")
            .agg(F.count(F.lit(1)).alias("count")))


def hourly_counts(records: DataFrame, files: DataFrame, by_device: bool = False, minutes: int = 60,
                  also: Sequence[str] = ()) -> DataFrame:
    """Lines per wall-clock hour (or slot of ``minutes``) and level, and device or
    the columns ``also`` of ``records`` if asked, from distinct records
    (``file_id``, ``date``, ``time``, ``level``) and the file table.

    Counts are first taken per file, date, clock slot and level, right after
    the de-duplicating shuffle; only those counts meet the file table (for
    the capture year) and the final grouping, so no line crosses a second
    shuffle. Lines whose date does not exist in their year, whose clock time
    is impossible, or whose file has no capture year are left out, as they
    have no timestamp. Slots start at whole multiples of their length after
    midnight, so ``minutes`` must divide a day.
    """
    from logkiln.operators.parse import file_calendar

    if 1440 % minutes:
        raise ValueError("a slot's minutes must divide a day")
    since_midnight = F.substring("time", 1, 2).cast("int") * 60 + F.substring("time", 4, 2).cast("int")
    pre = (records.where(C.valid_clock("time"))
           .groupBy("file_id", "date", F.floor(since_midnight / minutes).cast("int").alias("_slot"), "level", *also)
           .agg(F.count(F.lit(1)).alias("_n")))
    joined = pre.join(file_calendar(files), "file_id", "left")
    year = C.line_year("capture_year", "start_month", "date")
    start = F.col("_slot") * minutes
    clock = F.format_string("%02d:%02d:00.000", F.floor(start / 60).cast("int"), start % 60)
    joined = joined.withColumn("hour", C.line_time(year, "date", clock)).where(F.col("hour").isNotNull())
    by = ["device_id"] if by_device else []
    if by_device:
        joined = joined.where(F.col("device_id").isNotNull())
    return joined.groupBy(*by, "hour", "level", *also).agg(F.sum("_n").cast("long").alias("count"))


def series_positions(series: DataFrame, order: Sequence, by: Sequence[str] = (),
                     chunk: str | None = None) -> DataFrame:
    """Add ``pos``, the 0-based row number of each row within its series.

    Rows are numbered within coarse chunks and shifted by the sizes of all
    earlier chunks, which come from a one-row-per-chunk table. ``chunk``
    names a column that never decreases along ``order`` (by default the day
    of the first order column). No step sorts a whole series in one task. The
    series is written once, so what it was counted from is read only once.
    """
    by = list(by)
    chunk_expr = F.to_date(order[0]) if chunk is None else F.col(chunk)
    df = cut_lineage(series.withColumn("_chunk", chunk_expr))
    in_chunk = Window.partitionBy(*by, "_chunk").orderBy(*order)
    whole_chunk = Window.partitionBy(*by, "_chunk")
    df = df.withColumn("_rn", F.row_number().over(in_chunk)).withColumn("_n", F.count(F.lit(1)).over(whole_chunk))
    sizes = df.where(F.col("_rn") == 1).select(*by, "_chunk", "_n")
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_chunk",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = df.join(offsets, [*by, "_chunk"])
    return (out.withColumn("pos", F.col("_offset") + F.col("_rn") - F.lit(1))
            .drop("_chunk", "_rn", "_n", "_offset"))


def rolling_features(series: DataFrame, order: Sequence[str] = ("hour", "level"),
                     by: Sequence[str] = (), value: str = "count", window: int = 6,
                     lags: Sequence[int] = (1, 5), block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Lags and rolling statistics of ``value`` along each ordered series.

    Adds ``prev_count`` / ``prev_{n}_count`` for each lag, and over the row
    and up to ``window - 1`` rows before it: ``rolling_mean``,
    ``rolling_stddev`` (sample; NULL for one row), and the exact frame
    aggregates ``_frame_n``, ``_frame_sum``, ``_frame_sumsq``.
    """
    overlap = max(window - 1, max(lags, default=0))
    if block_rows < max(overlap, 1):
        raise ValueError(f"block_rows must be at least {overlap}")
    by = list(by)
    pos = series_positions(series, list(order), by)
    block = F.floor(F.col("pos") / F.lit(block_rows)).cast("long")
    tail = (F.col("pos") % F.lit(block_rows)) >= F.lit(block_rows - overlap)
    homes = F.array(F.struct(block.alias("b"), F.lit(False).alias("copy")),
                    F.when(tail, F.struct((block + 1).alias("b"), F.lit(True).alias("copy"))))
    spread = (pos.withColumn("_home", F.explode(homes)).where(F.col("_home").isNotNull())
              .select("*", F.col("_home.b").alias("_block"), F.col("_home.copy").alias("_copy"))
              .drop("_home"))
    w = Window.partitionBy(*by, "_block").orderBy("pos")
    frame = w.rowsBetween(-(window - 1), 0)
    v = F.col(value)
    cols = []
    for n in lags:
        name = "prev_count" if n == 1 else f"prev_{n}_count"
        cols.append(F.lag(v, n).over(w).alias(name))
    cols += [
        F.avg(v).over(frame).alias("rolling_mean"),
        F.stddev_samp(v).over(frame).alias("rolling_stddev"),
        F.count(v).over(frame).alias("_frame_n"),
        F.sum(v).over(frame).alias("_frame_sum"),
        F.sum(v.cast("decimal(19,0)") * v.cast("decimal(19,0)")).over(frame).alias("_frame_sumsq"),
    ]
    out = spread.select("*", *cols).where(~F.col("_copy"))
    return out.drop("_block", "_copy")


def burst_flag(value: str = "count", multiplier: float | str = 0.5) -> Column:
    """1 when value > rolling_mean + multiplier * rolling_stddev, else 0;
    NULL for a one-row frame.

    Judged exactly in integers: with frame size n, sum S, sum of squares Q and
    multiplier a/b, the rule is n*c > S and b^2 * (n*c - S)^2 * (n-1) > a^2 * n *
    (n*Q - S^2). Decimal arithmetic keeps large counts from overflowing and
    avoids deciding ties by floating-point rounding. A multiplier has two
    decimals at most.
    """
    k = Fraction(str(multiplier))
    if k < 0 or 100 % k.denominator:
        raise ValueError("a multiplier is at least 0 and has two decimals at most")
    d = "decimal(38,0)"
    n = F.col("_frame_n").cast(d)
    c = F.col(value).cast(d)
    s = F.col("_frame_sum").cast(d)
    q = F.col("_frame_sumsq").cast(d)
    diff = n * c - s
    spread = n * q - s * s
    rule = (diff > 0) & (F.lit(k.denominator ** 2) * diff * diff * (n - 1) > F.lit(k.numerator ** 2) * n * spread)
    return F.when(F.col("_frame_n") < 2, F.lit(None).cast("int")).otherwise(rule.cast("int"))


def flag_bursts(series: DataFrame, order: Sequence[str] = ("hour", "level"),
                by: Sequence[str] = (), window: int = 6, multiplier: float | str = 0.5,
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Burst flags over each series: the first row of a series (whose
    deviation is undefined) is dropped, and a missing fifth lag becomes 0.

    The rolling frame includes the current row, so with a six-row frame the
    z-score can never exceed 5 / sqrt(6) (about 2.04): large multipliers
    would never fire.
    """
    feats = rolling_features(series, order, by, window=window, block_rows=block_rows)
    flagged = feats.withColumn("anomaly", burst_flag("count", multiplier))
    flagged = flagged.where(F.col("anomaly").isNotNull())
    return flagged.withColumn("prev_5_count", F.coalesce("prev_5_count", F.lit(0).cast("long")))


def burst_causes(counts: DataFrame, window: int = 6, top: int = 3) -> DataFrame:
    """The components that rose most in each burst of a level.

    ``counts`` holds ``hour, level, component, count``. A component's rise is its
    count in the burst hour less its mean count over the up to ``window - 1`` rows
    before it in the level's series, where absence counts as 0. Every burst names the
    rows it looks at, and only those rows' components are summed, so a component
    needs no series of its own. Rises are compared as whole numbers (times the
    number of earlier rows); ties go to the smaller name.
    """
    counts = cut_lineage(counts)
    total = counts.groupBy("hour", "level").agg(F.sum("count").cast("long").alias("count"))
    flags = cut_lineage(flag_bursts(total, ("hour",), ("level",), window=window).select("hour", "level", "anomaly"))
    placed = cut_lineage(series_positions(total.select("hour", "level"), ["hour"], ["level"]))
    bursts = placed.join(flags.where("anomaly = 1"), ["hour", "level"])
    earlier = F.least(F.col("pos"), F.lit(window - 1))
    looked_at = bursts.select("level", F.col("hour").alias("burst"), earlier.alias("n"), F.col("pos").alias("_own"),
                              F.explode(F.sequence(F.col("pos") - earlier, F.col("pos"))).alias("pos"))
    rows = looked_at.join(placed, ["level", "pos"]).select("level", "hour", "burst", "n", (F.col("pos") == F.col("_own")).alias("own"))
    seen = rows.join(counts, ["level", "hour"]).groupBy("level", "burst", "n", "component").agg(
        F.coalesce(F.sum(F.when(F.col("own"), F.col("count"))), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(~F.col("own"), F.col("count"))), F.lit(0)).cast("long").alias("before"))
    scaled = seen.withColumn("_rise", F.col("lines") * F.col("n") - F.col("before")).where("_rise > 0")
    order = Window.partitionBy("level", "burst").orderBy(F.desc("_rise"), "component")
    ranked = scaled.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top)
    return ranked.select(F.col("burst").alias("hour"), "level", "rank", "component", "lines",
                         (F.col("lines") - F.col("before") / F.col("n")).alias("rise"))


def compare_burst_rules(counts: DataFrame, slots: Sequence[int], windows: Sequence[int], multipliers: Sequence[float]) -> DataFrame:
    """How much each burst rule flags, per level.

    ``counts`` holds ``hour, level, count`` for slots that all of ``slots`` (minutes)
    are multiples of. One rolling pass serves all multipliers of a slot length and window.
    """
    counts, rated = cut_lineage(counts), []
    for minutes in slots:
        series = counts.groupBy(C.truncate_minutes("hour", minutes).alias("hour"), "level").agg(F.sum("count").cast("long").alias("count"))
        for window in windows:
            rows = rolling_features(series, ("hour",), ("level",), window=window).where("_frame_n > 1")
            flags = [F.struct(F.lit(float(m)).alias("multiplier"), burst_flag("count", m).alias("burst")) for m in multipliers]
            rules = rows.select("level", "count", F.explode(F.array(*flags)).alias("rule"))
            rated.append(rules.groupBy("level", "rule.multiplier").agg(
                F.count("*").alias("rated_rows"), F.sum("rule.burst").cast("long").alias("bursts"),
                F.coalesce(F.sum(F.when(F.col("rule.burst") == 1, F.col("count"))), F.lit(0)).cast("long").alias("burst_lines"))
                .select(F.lit(minutes).alias("slot_minutes"), F.lit(window).alias("window_rows"), "multiplier", "level",
                        "rated_rows", "bursts", "burst_lines"))
    return reduce(DataFrame.unionAll, rated)


BURST_COLUMNS = ["hour", "level", "count", "prev_count", "prev_5_count",
                 "rolling_mean", "rolling_stddev", "anomaly"]


def burst_episodes(flags: DataFrame, by: Sequence[str] = ("level",), step_hours: int = 1) -> DataFrame:
    """Merge consecutive flagged hours of a series into episodes.

    Flagged rows whose hours are exactly ``step_hours`` apart form one
    episode. The episode id is the hour minus the row's rank among flagged
    hours of its series, which stays constant along a run (gaps and islands).
    The rank is computed per series and day, shifted by earlier days' counts,
    so no series is sorted in one task.
    """
    by = list(by)
    hit = flags.where(F.col("anomaly") == 1).select(*by, "hour", "count")
    ranked = series_positions(hit, ["hour"], by)
    step = F.make_dt_interval(F.lit(0), F.lit(step_hours), F.lit(0), F.lit(0))
    anchor = F.col("hour") - F.col("pos") * step
    return (ranked.groupBy(*by, anchor.alias("_episode"))
            .agg(F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"),
                 F.count(F.lit(1)).cast("int").alias("hours"),
                 F.sum("count").cast("long").alias("lines"))
            .drop("_episode"))


def burst_feature_array(flags: DataFrame) -> DataFrame:
    """The seven forest features of each flagged series row, as doubles, in
    order: prev_count, prev_5_count, rolling_mean, rolling_stddev, and the
    minute, day of month and month of the hour."""
    feats = F.array(*[F.col(c).cast("double") for c in
                      ("prev_count", "prev_5_count", "rolling_mean", "rolling_stddev")],
                    F.minute("hour").cast("double"), F.dayofmonth("hour").cast("double"),
                    F.month("hour").cast("double"))
    return flags.select("hour", "level", "anomaly", feats.alias("features"))
