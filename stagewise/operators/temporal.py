"""Interval operators over per-entity event sequences.

They take entity, time and state column names, so they apply to any event
table, not only the recruiting funnel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_order(order: Sequence[str]) -> list[Column]:
    """Ascending order, nulls first, on each column."""
    return [F.col(c).asc_nulls_first() for c in order]


def with_next_date_window(events: DataFrame, entity: str = "candidate_id",
                          order: Sequence[str] = ("created_at", "branch", "activity_id"),
                          date: str = "date", out: str = "max_date") -> DataFrame:
    """Date of each entity's next event, by a window over the whole entity.

    Simple, but all events of one entity go to one task; see
    ``with_next_date`` for the form that stays balanced when one entity
    holds a large share of all events.
    """
    w = Window.partitionBy(entity).orderBy(*sequence_order(order))
    return events.withColumn(out, F.lead(F.col(date)).over(w))


def with_next_date(events: DataFrame, entity: str = "candidate_id",
                   order: Sequence[str] = ("created_at", "branch", "activity_id"),
                   date: str = "date", out: str = "max_date", stored: bool = False) -> DataFrame:
    """Attach the date of each entity's next event (its exclusive end).

    ``date`` must be the calendar date of the first ``order`` column (null
    when it is null), so events sort by date first, null dates first.

    Exact, and balanced however many events one entity has: an event that is
    not the last of its (entity, date) group is followed by an event of the
    same date. Only each group's last event needs the next date with events,
    which a window over (entity, date) groups gives; that window holds one
    row per active day, bounded by the calendar rather than by the number of
    events. Group maxima combine map-side, and the final join is an equi-join
    on (entity, date), which AQE can split if one group is still large.
    Both the group maxima and the join read the events, so they are
    checkpointed unless they are ``stored`` in a table already.
    """
    events = events if stored else events.checkpoint()
    key = F.struct(*_null_first_key(order))
    groups = events.groupBy(F.col(entity).alias("_e"), F.col(date).alias("_d")).agg(
        F.max(key).alias("_last"))
    w = Window.partitionBy("_e").orderBy(F.col("_d").asc_nulls_first())
    groups = groups.withColumn("_next", F.lead("_d").over(w))
    joined = events.join(groups, (F.col(entity) == F.col("_e"))
                         & F.col(date).eqNullSafe(F.col("_d")), "left")
    is_last = F.struct(*_null_first_key(order)).eqNullSafe(F.col("_last"))
    return joined.withColumn(out, F.when(is_last, F.col("_next")).otherwise(F.col(date))).drop(
        "_e", "_d", "_last", "_next")


def _null_first_key(order: Sequence[str]) -> list[Column]:
    """Struct fields that order like ``ORDER BY c ASC NULLS FIRST, ...``."""
    parts = []
    for i, c in enumerate(order):
        parts.append(F.col(c).isNotNull().alias(f"_n{i}"))
        parts.append(F.col(c).alias(f"_v{i}"))
    return parts


def expand_days(intervals: DataFrame, as_of, start: str = "date", end: str = "max_date",
                out: str = "day") -> DataFrame:
    """One row per day an interval holds: start <= day <= as_of, day < end.

    Generated straight from each row's bounds, so the work is proportional to
    the output, not events x calendar.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    last = F.least(F.date_sub(F.col(end), 1), as_of_col)
    kept = intervals.where(F.col(start).isNotNull() & (F.col(start) <= last))
    return kept.withColumn(out, F.explode(F.sequence(F.col(start), last)))


ROWS_PER_TASK = 1 << 23


def expand_days_dealt(intervals: DataFrame, as_of, keys: Sequence[Column | str], tasks: int = 1,
                      start: str = "date", end: str = "max_date", out: str = "day") -> DataFrame:
    """``expand_days`` with the intervals dealt to tasks by ranges of ``keys`` first.

    Intervals are few and unlike in length. They are dealt out before they
    become days, in at least ``tasks`` parts and more when there are many days,
    so days are never shuffled, sorted or kept anywhere on their way to a table.
    ``intervals`` is read several times and should be stored or checkpointed.
    """
    days = days_held(intervals, as_of, start, end)
    return expand_days(intervals.repartitionByRange(max(tasks, -(-days // ROWS_PER_TASK)), *keys), as_of, start, end, out)


def expand_days_evenly(intervals: DataFrame, as_of, entity: str, tasks: int,
                       start: str = "date", end: str = "max_date", out: str = "day") -> DataFrame:
    """``expand_days`` with each entity's intervals in one task, in order, and about as many days in every task.

    The number of parts is a multiple of ``tasks``, the number that run at a
    time, so none of these waits while a last few parts are made. An entity may
    hold one interval a day, so it can't fill a part. ``intervals`` is read twice
    and should be stored or checkpointed.
    """
    parts = tasks * max(1, -(-days_held(intervals, as_of, start, end) // (tasks * ROWS_PER_TASK)))
    return expand_days(intervals.repartition(parts, entity).sortWithinPartitions(entity, start), as_of, start, end, out)


def days_held(intervals: DataFrame, as_of, start: str = "date", end: str = "max_date") -> int:
    """Number of rows that ``expand_days`` makes."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    held = F.datediff(F.least(F.date_sub(F.col(end), 1), as_of_col), F.col(start)) + 1
    return intervals.agg(F.sum(F.greatest(held, F.lit(0)))).first()[0] or 0


def cut_at_spans(intervals: DataFrame, as_of, days: int, start: str = "date", end: str = "max_date",
                 out: str = "span") -> DataFrame:
    """Intervals through ``as_of``, cut where the calendar's spans of ``days`` days meet; ``out`` numbers the spans."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    last = F.least(F.date_sub(F.col(end), 1), as_of_col)
    number = lambda day: F.floor(F.unix_date(day) / days).cast("int")
    first_day = lambda span: F.date_from_unix_date((span * days).cast("int"))
    pieces = intervals.where(F.col(start).isNotNull() & (F.col(start) <= last)).withColumn("_last", last).withColumn(
        out, F.explode(F.sequence(number(F.col(start)), number(F.col("_last")))))
    return pieces.withColumns({start: F.greatest(F.col(start), first_day(F.col(out))),
                               end: F.least(F.date_add("_last", 1), first_day(F.col(out) + 1))}).drop("_last")


def changed_periods(old: DataFrame, new: DataFrame, keys: Sequence[str], start: str = "date", end: str = "max_date",
                    out: str = "change") -> DataFrame:
    """Periods in which only one of two tables holds a row with these ``keys``: 'removed' if the old one does, else 'added'.

    Every interval must have an ``end``. Each counts one more on its first day
    and one less on its end, so the days in between need not be made.
    """
    marks = [rows.select(*keys, F.explode(F.array(
        F.struct(F.col(start).alias(start), F.lit(sign).alias("_d")),
        F.struct(F.col(end).alias(start), F.lit(-sign).alias("_d")))).alias("_m")).select(*keys, "_m.*")
        for rows, sign in ((old, -1), (new, 1))]
    steps = marks[0].unionByName(marks[1]).groupBy(*keys, start).agg(F.sum("_d").alias("_d")).where("_d != 0")
    w = Window.partitionBy(*keys).orderBy(start)
    return steps.select(*keys, start, F.lead(start).over(w).alias(end), F.sum("_d").over(w).alias("_n")).where("_n != 0").select(
        F.when(F.col("_n") > 0, "added").otherwise("removed").alias(out), *keys, start, end)


def daily_counts(intervals: DataFrame, as_of, group: Sequence[str], start: str = "date",
                 end: str = "max_date", out: str = "day", count: str = "n") -> DataFrame:
    """Rows per day and group without expanding every interval.

    Each interval adds +1 on its first day and -1 on the day after its last;
    a running sum per group over the days with changes gives the count, and a
    day spine from each group's first change to ``as_of`` fills the gaps.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    last = F.least(F.date_sub(F.col(end), 1), as_of_col)
    kept = intervals.where(F.col(start).isNotNull() & (F.col(start) <= last))
    change = F.explode(F.array(F.struct(F.col(start).alias(out), F.lit(1).alias("_d")),
                               F.struct(F.date_add(last, 1).alias(out), F.lit(-1).alias("_d"))))
    deltas = kept.select(*group, change.alias("_c")).select(*group, "_c.*")
    per_day = deltas.groupBy(*group, out).agg(F.sum("_d").alias("_d"))
    w = Window.partitionBy(*group).orderBy(out).rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.withColumn("_n", F.sum("_d").over(w))
    nxt = F.lead(F.col(out)).over(Window.partitionBy(*group).orderBy(out))
    spans = running.withColumn("_until", F.coalesce(F.date_sub(nxt, 1), as_of_col))
    spans = spans.where((F.col("_n") > 0) & (F.col(out) <= as_of_col))
    days = spans.withColumn(out, F.explode(F.sequence(F.col(out),
                                                      F.least(F.col("_until"), as_of_col))))
    return days.select(*group, out, F.col("_n").cast("bigint").alias(count))


def with_next(events: DataFrame, entity: str, order: Sequence[str], bucket: str,
              cols: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Attach the next event's ``cols`` (per entity, in ``order``) as
    ``prefix + col``, plus ``has_next``.

    ``bucket`` must not decrease along ``order`` (e.g. the event date, nulls
    first). Windows only span one (entity, bucket) group; the last event of a
    group takes the first event of the entity's next non-empty bucket, found
    by a window over one row per (entity, bucket). A single entity with a
    huge number of events is thus spread over its buckets.
    """
    key = F.struct(*_null_first_key(order))
    w_in = Window.partitionBy(entity, bucket).orderBy(*sequence_order(order))
    ev = events.withColumn("_k", key).withColumn("_in", F.lead(F.lit(1)).over(w_in).isNotNull())
    for c in cols:
        ev = ev.withColumn(prefix + c, F.lead(F.col(c)).over(w_in))
    ev = ev.checkpoint()
    firsts = ev.groupBy(F.col(entity).alias("_e"), F.col(bucket).alias("_b")).agg(
        F.min(F.struct(F.col("_k"), F.struct(*[F.col(c) for c in cols]).alias("_r"))).alias("_f"))
    w = Window.partitionBy("_e").orderBy(F.col("_b").asc_nulls_first())
    firsts = firsts.withColumn("_nf", F.lead("_f").over(w)).drop("_f")
    joined = ev.join(firsts, (F.col(entity) == F.col("_e")) & F.col(bucket).eqNullSafe(F.col("_b")),
                     "left")
    for c in cols:
        joined = joined.withColumn(prefix + c, F.when(F.col("_in"), F.col(prefix + c))
                                   .otherwise(F.col(f"_nf._r.{c}")))
    joined = joined.withColumn("has_next", F.col("_in") | F.col("_nf").isNotNull())
    return joined.drop("_k", "_in", "_e", "_b", "_nf")


def running_count_before(events: DataFrame, entity: str, order: Sequence[str], bucket: str,
                         flag: str, out: str) -> DataFrame:
    """Number of earlier events of the entity (in ``order``) whose ``flag`` is
    true, without a window over the whole entity: a running sum inside each
    (entity, bucket) plus the totals of the entity's earlier buckets."""
    w_in = Window.partitionBy(entity, bucket).orderBy(*sequence_order(order)).rowsBetween(
        Window.unboundedPreceding, -1)
    ev = events.withColumn("_local", F.coalesce(F.sum(F.col(flag).cast("int")).over(w_in),
                                                F.lit(0))).checkpoint()
    totals = ev.groupBy(F.col(entity).alias("_e"), F.col(bucket).alias("_b")).agg(
        F.sum(F.col(flag).cast("int")).alias("_t"))
    w = Window.partitionBy("_e").orderBy(F.col("_b").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    totals = totals.withColumn("_off", F.coalesce(F.sum("_t").over(w), F.lit(0))).drop("_t")
    joined = ev.join(totals, (F.col(entity) == F.col("_e")) & F.col(bucket).eqNullSafe(F.col("_b")),
                     "left")
    return joined.withColumn(out, (F.col("_off") + F.col("_local")).cast("bigint")).drop(
        "_local", "_e", "_b", "_off")


def with_state_at(events: DataFrame, states: DataFrame, key: str, at: str, since: str, columns: Sequence[str]) -> DataFrame:
    """Adds to each event the ``columns`` of its entity's latest state with ``since`` <= ``at``; null if there is none.

    ``key`` names the entity in both tables; a state holds until the entity's
    next one. Events and states meet within one (entity, day), where a single
    sorted pass finds the state, so neither many events nor one long-lasting
    state fill a task. A day's first events take the last state of earlier days,
    found by a window over one row per (entity, day).
    """
    known = events.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    state = F.struct(*columns)
    marks = known.select(F.col(key).alias("_k"), F.col(at).alias("_t"), F.struct(*events.columns).alias("_event"),
                         F.lit(None).cast(states.select(state.alias("s")).schema["s"].dataType).alias("_state"))
    turns = states.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_k"), F.col(since).alias("_t"), state.alias("_state"))
    day = F.to_date("_t").alias("_day")
    both = marks.unionByName(turns, allowMissingColumns=True).select("*", day)
    # A state that begins at the very time of an event already holds for it.
    within = Window.partitionBy("_k", "_day").orderBy("_t", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = both.withColumn("_now", F.last("_state", ignorenulls=True).over(within)).where("_event IS NOT NULL")
    days = marks.select("_k", day).distinct().unionByName(
        turns.groupBy("_k", day).agg(F.max(F.struct("_t", "_state")).alias("_last")), allowMissingColumns=True).groupBy(
        "_k", "_day").agg(F.max("_last").alias("_last"))
    before = Window.partitionBy("_k").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_k", "_day", F.last("_last", ignorenulls=True).over(before)["_state"].alias("_before"))
    found = seen.join(carried, ["_k", "_day"], "left").select("_event.*", F.coalesce("_now", "_before").alias("_found"))
    rest = events.where(F.col(key).isNull() | F.col(at).isNull())
    whole = found.unionByName(rest, allowMissingColumns=True)
    return whole.select(*events.columns, *[F.col("_found")[c].alias(c) for c in columns])
