"""Results over two time axes: when they held, and when that was known.

A result holds from its own time until the next result of its person and code.
What the next one is can change, as results arrive late. Each arrival splits the
span that was known to cover its time.

Most results arrive in turn: none with a later time was known before them. Such
a result ends the span of the one before it, and nothing later changes that. So
results in turn cut a pair's line into stretches that have no effect on each
other, and only the late results between two of them need to be worked through.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortflow.operators.latency import with_finish_times
from cohortflow.operators.replay import GROUPS, MANY_EVENTS
from cohortflow.operators.results import dedupe_events
from cohortflow.operators.scan import order_buckets
from cohortflow.policy import DEFAULT_POLICY, SeminarPolicy

P, C = "person_id", "req_code"
OPEN = np.iinfo("int64").min  # NaT as a number
SPANS = "person_id long, req_code string, event_id long, result_code string, valid_from timestamp_ntz, valid_to timestamp_ntz, known_from timestamp_ntz, known_to timestamp_ntz"


def _is_busy(events: DataFrame) -> Column | None:
    """Whether a row's pair has too many ``events`` for one task, or shares its group with such a pair; None if no row's does."""
    group = F.pmod(F.xxhash64(P, C), F.lit(GROUPS))
    # At most one row per group reaches the driver.
    large = events.groupBy(group.alias("group")).count().filter(F.col("count") > MANY_EVENTS).collect()
    return group.isin([g["group"] for g in large]) if large else None


def _backwards(key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key).orderBy(F.desc("ts"), F.desc("event_id"))


def _turn() -> Column:
    return F.when(F.col("in_turn"), F.struct("ts", "event_id", "known_from"))


def _mark_in_turn(events: DataFrame, key: Sequence[str], known_ahead: Column) -> DataFrame:
    """``events`` with ``in_turn``: none of the later ones of ``key`` was known before, nor one beyond, first known at ``known_ahead``."""
    known_later = F.least(F.min("known_from").over(_backwards(key).rowsBetween(Window.unboundedPreceding, -1)), known_ahead)
    return events.withColumn("in_turn", F.coalesce(F.col("known_from") <= known_later, F.lit(True)))


def _add_next(marked: DataFrame, key: Sequence[str], *ahead: Column) -> DataFrame:
    """``marked`` with ``next`` and ``late_between``; ``ahead`` are the next in turn beyond ``key``, and whether the first there is in turn."""
    later = _backwards(key).rowsBetween(Window.unboundedPreceding, -1)
    follows_in_turn = F.coalesce(F.lag("in_turn").over(_backwards(key)), *ahead[1:], F.lit(True))
    return marked.withColumns({
        "next": F.coalesce(F.min(_turn()).over(later), *ahead[:1]),
        "late_between": ~F.col("in_turn") | ~follows_in_turn,
    })


def _with_next_by_slices(events: DataFrame, buckets: int | None) -> DataFrame:
    """Like :func:`with_next_in_turn`, but along the line of all pairs, cut into slices, so that a busy pair is spread out."""
    pair, key = [P, C], [P, C, "_bucket"]
    line = order_buckets(events, [*pair, "ts", "event_id"], buckets)
    slices = Window.partitionBy(*pair).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)

    first_known = line.groupBy(*key).agg(F.min("known_from").alias("_known"))
    first_known = first_known.select(*key, F.min("_known").over(slices).alias("_known"))
    marked = _mark_in_turn(line.join(first_known, key), key, F.col("_known"))

    follower = F.struct("ts", "event_id", "in_turn")
    firsts = marked.groupBy(*key).agg(F.min(_turn()).alias("_turn"), F.min(follower).alias("_follower"))
    firsts = firsts.select(*key, F.min("_turn").over(slices).alias("_turn"), F.min("_follower").over(slices).alias("_follower"))
    return _add_next(marked.join(firsts, key), key, F.col("_turn"), F.col("_follower.in_turn"))


def with_next_in_turn(events: DataFrame, busy: Column | None = None, buckets: int | None = None) -> DataFrame:
    """``events`` with ``next``, the next result in turn of the pair, and ``late_between``, whether late ones precede it.

    ``events`` has ``known_from``. Late results count as having late ones between.
    Pairs that are ``busy`` are scanned slice by slice; with ``buckets``, all are, in so many slices.
    """
    columns = [*events.columns, "next", "late_between"]
    if buckets:
        return _with_next_by_slices(events, buckets).select(*columns)
    usual = events if busy is None else events.filter(~busy)
    found = _add_next(_mark_in_turn(usual, [P, C], F.lit(None)), [P, C]).select(*columns)
    return found if busy is None else found.unionByName(_with_next_by_slices(events.filter(busy), buckets).select(*columns))


def split_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The spans of results between two in turn, given from the last to the first of each stretch.

    ``ahead`` holds the results after the current one that can still end a span:
    each was known later than the ones behind it. It is all that is kept in memory.
    """
    stretch, ahead = None, []
    for batch in batches:
        times = [batch[c].to_numpy("datetime64[us]").astype("int64").tolist() for c in ("ts", "known_from", "next_ts", "next_known")]
        spans = []  # row, end, known from, known to
        for row, (end_id, ts, known, next_ts, next_known) in enumerate(zip(batch["next_id"].tolist(), *times)):
            if end_id != stretch:
                stretch, ahead = end_id, [(next_ts, next_known)]
            found, until = [], OPEN
            while ahead and ahead[-1][1] > known:
                end, since = ahead.pop()
                found.append([row, end, since, until])
                until = since
            found.append([row, ahead[-1][0] if ahead else OPEN, known, until])
            if ahead and ahead[-1][1] == known:
                ahead.pop()
            ahead.append((ts, known))
            for span in found:
                if spans and spans[-1][:2] == span[:2]:  # another result of the same time: nothing changed
                    spans[-1][2] = span[2]
                else:
                    spans.append(span)
        rows, *ends = np.array(spans, "int64").reshape(-1, 4).T
        out = batch[[P, C, "event_id", "result_code", "ts"]].iloc[rows].rename(columns={"ts": "valid_from"}).reset_index(drop=True)
        yield out.assign(**{name: values.astype("datetime64[us]") for name, values in zip(("valid_to", "known_from", "known_to"), ends)})


def result_history(
    appointments: DataFrame, updates: DataFrame, batches: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY, buckets: int | None = None
) -> DataFrame:
    """Each logged result's span of validity, as it was known in each period.

    A result is known once the first stream batch that covers it is done; results
    not yet known, and those without an appointment, are left out. An end of NULL
    is open. Results replaced at their own time have no span. At any moment of
    knowledge, the spans of a person and code follow each other without gaps.
    """
    required = F.col(C).isin(*policy.required_codes)
    scheduled, logged = appointments.filter(required).select(P, C).distinct(), updates.filter(required)
    events = dedupe_events(logged).select(P, C, "event_id", "result_code", "ts")
    known = with_finish_times(events, batches, buckets).filter("finished_ts IS NOT NULL").withColumnRenamed("finished_ts", "known_from")
    # Joined here, the results lie by pair already when the next one in turn is looked for.
    line = with_next_in_turn(known.join(scheduled, [P, C], "left_semi"), _is_busy(logged), buckets).checkpoint()

    # With nothing late in between, a span is open until the next result is known.
    span = lambda end, since, until: F.struct(end.alias("valid_to"), since.alias("known_from"), until.alias("known_to"))
    never, since, then = F.lit(None).cast("timestamp_ntz"), F.col("known_from"), F.col("next.known_from")
    spans = F.when(then > since, F.array(span(never, since, then), span(F.col("next.ts"), then, never)))
    spans = spans.otherwise(F.array(span(F.col("next.ts"), since, never)))
    own = [P, C, "event_id", "result_code"]
    plain = line.filter("NOT late_between").select(*own, F.col("ts").alias("valid_from"), F.inline(spans))

    crowded = line.filter("late_between").select(
        *own, "ts", "known_from", F.col("next.event_id").alias("next_id"), F.col("next.ts").alias("next_ts"), then.alias("next_known")
    )
    worked = crowded.repartition("next_id").sortWithinPartitions("next_id", F.desc("ts"), F.desc("event_id")).mapInPandas(split_spans, SPANS)
    return plain.unionByName(worked).filter("valid_to IS NULL OR valid_to > valid_from")
