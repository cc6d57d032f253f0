"""Give people with open seminars seats in sessions that hold only so many.

Seats are dealt out in rounds. In each, the people who wait for a seminar on a
campus and the seats left there are put in random order, and the first person is
offered the first seat, the second the second, and so on. People take what does
not overlap with their other sessions and wait for the next round with the rest.
When dealing at random no longer helps, everyone looks at the seats of a few days
at once, so that in the end nobody waits who could have a seat. Who finds none on
their own campus then gets one on any.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import row_key
from cohortflow.operators.requirements import outstanding_requirements
from cohortflow.operators.scan import numbered
from cohortflow.policy import DEFAULT_POLICY, SeminarPolicy
from cohortflow.sources.workspace import checkpoint_root

P, C = "person_id", "req_code"
SESSION = ["campus", C, "session_date", "from_time", "to_time"]
SEAT = [P, *SESSION]
REPEAT_DAYS = 364  # 52 weeks, so that a session keeps its day of the week


def coming_sessions(appointments: DataFrame, people: DataFrame, as_of: dt.date, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """The sessions of the 52 weeks before ``as_of``, held again a year later, with a seat for each person who was there."""
    held = appointments.filter(
        F.col(C).isin(*policy.required_codes)
        & (F.col("appt_date") > F.lit(as_of - dt.timedelta(days=REPEAT_DAYS)))
        & (F.col("appt_date") < F.lit(as_of))
    ).withColumn("session_date", F.date_add("appt_date", REPEAT_DAYS))
    placed = held.join(people.filter("campus is not null").select(P, "campus"), P)
    return placed.select(*SEAT).distinct().groupBy(*SESSION).agg(F.count(F.lit(1)).alias("seats"))


def _overlap(one: Column, other: Column) -> Column:
    return (
        (one["session_date"] == other["session_date"])
        & (one["from_time"] < other["to_time"])
        & (other["from_time"] < one["to_time"])
    )


def _taken(offers: DataFrame, given: DataFrame) -> DataFrame:
    """The offers that people take: none that overlaps with a session they have or took before.

    A person has at most one session for each required code, so the lists are short.
    """
    sides = [given.join(offers.select(P).distinct(), P, "left_semi").withColumn("new", F.lit(False)), offers.withColumn("new", F.lit(True))]
    lists = sides[0].select("new", *SEAT).unionByName(sides[1].select("new", *SEAT)).groupBy(P).agg(
        F.sort_array(F.collect_list(F.struct("new", C, "session_date", "from_time", "to_time", "campus"))).alias("all")
    )
    keep = lambda kept, s: F.when(s["new"] & F.exists(kept, lambda k: _overlap(k, s)), kept).otherwise(F.concat(kept, F.array(s)))
    return (
        lists.select(P, F.explode(F.aggregate("all", F.slice("all", 1, 0), keep)).alias("s"))
        .filter("s.new").select(P, "s.*").select(*SEAT)
    )


def _dealt(waiting: DataFrame, free: DataFrame, pool: list[str], turn: int) -> DataFrame:
    """One seat for each person, or one person for each seat, whichever are fewer."""
    people = numbered(waiting.withColumn("_mix", F.xxhash64(F.lit(turn), P, C)), pool, ["_mix", P])
    seats = free.select(*SESSION, F.explode(F.sequence(F.lit(1), F.col("left").cast("int"))).alias("_seat"))
    seats = numbered(seats.withColumn("_mix", F.xxhash64(F.lit(turn), row_key(*SESSION), "_seat")), pool, ["_mix", *SESSION, "_seat"])
    return people.select(P, *pool, "nth").join(seats, [*pool, "nth"]).select(*SEAT)


def _found(waiting: DataFrame, free: DataFrame, pool: list[str], given: DataFrame, days: int) -> DataFrame:
    """For each person who can have one, a free seat on one of the first ``days`` days that have any.

    A person's other sessions lie on fewer days than that, so none is missed.
    """
    dates = free.select(*pool, "session_date").distinct()
    first = dates.withColumn("_day", F.row_number().over(Window.partitionBy(*pool).orderBy("session_date"))).filter(F.col("_day") <= days)
    near = free.join(first.drop("_day"), [*pool, "session_date"])
    choices = waiting.select(P, *pool).join(near, pool)
    busy = given.select(P, *[F.col(c).alias(f"_{c}") for c in ("session_date", "from_time", "to_time")])
    clash = (
        (choices[P] == busy[P]) & (F.col("session_date") == F.col("_session_date"))
        & (F.col("from_time") < F.col("_to_time")) & (F.col("_from_time") < F.col("to_time"))
    )
    mixed = F.xxhash64(P, *SESSION)
    one = choices.join(busy, clash, "left_anti").groupBy(P, C).agg(F.min(F.struct(mixed, *[c for c in SESSION if c != C], "left")).alias("s"))
    one = one.select(P, C, "s.*").select(*SEAT, "left")
    first_come = Window.partitionBy(*SESSION).orderBy(F.xxhash64(P), P)
    return one.withColumn("_turn", F.row_number().over(first_come)).filter(F.col("_turn") <= F.col("left")).select(*SEAT)


def assign_seats(
    open_pairs: DataFrame, sessions: DataFrame, given: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY
) -> DataFrame:
    """New seats (person, code and session) for people who wait, beside those already ``given``.

    ``open_pairs`` holds each person's ``campus`` and open ``req_code``,
    ``sessions`` their number of ``seats``. Afterwards nobody waits, or sits on
    another campus than their own, while a seat that fits them is left there.
    """
    checkpoint_root(sessions.sparkSession)
    waiting = open_pairs.join(given, [P, C], "left_anti").checkpoint()
    seats = given.select(*SEAT).checkpoint()
    for pool, rows in (["campus", C], waiting.filter("campus is not null")), ([C], waiting):
        turn, dealing = 0, True
        while True:
            used = seats.groupBy(*SESSION).agg(F.count(F.lit(1)).alias("used"))
            free = sessions.join(used, SESSION, "left").withColumn("left", F.col("seats") - F.coalesce("used", F.lit(0)))
            free = free.filter("left > 0").select(*SESSION, "left").checkpoint()
            rows = rows.join(seats, [P, C], "left_anti").checkpoint()
            offers = _dealt(rows, free, pool, turn) if dealing else _found(rows, free, pool, seats, len(policy.required_codes))
            offers = offers.checkpoint()
            taken = _taken(offers, seats).checkpoint()
            offered, n = offers.count(), taken.count()
            if not offered and not dealing:
                break
            # Once hardly anyone takes what chance offers, let people look for themselves.
            dealing = dealing and 2 * n > offered and n < offered
            seats, turn = seats.unionByName(taken).checkpoint(), turn + 1
    return seats.join(given, [P, C], "left_anti")


def open_pairs(appointments: DataFrame, people: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each person's open seminars, with the person's campus."""
    still_open = outstanding_requirements(appointments, policy).select(P, F.explode("open_codes").alias(C))
    return still_open.join(people.select(P, "campus"), P, "left")
