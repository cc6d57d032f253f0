"""Required activities: expanding the cohort, finding what is missing, checking completion.

Completion is a relational division ("has attended every required code").
Instead of one existence probe per code, each row contributes one bit per
code and ``bit_or`` per person yields the set of attended codes in a single
fixed-width hash aggregate that combines map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import code_bit, full_mask, mask_has_code, placeholder_date, run_clock
from cohortflow.schemas import APPOINTMENT_COLUMNS
from cohortflow.policy import DEFAULT_POLICY, SeminarPolicy

P, C = "person_id", "req_code"


def required_codes(lookup: DataFrame | None, policy: SeminarPolicy = DEFAULT_POLICY) -> tuple[str, ...]:
    """The required codes that exist in the code lookup table (all of them without a table).

    The result has at most as many entries as the policy lists, so bringing it
    to the driver is bounded by configuration, never by data.
    """
    if lookup is None:
        return policy.sorted_codes
    found = lookup.filter(F.col(C).isin(*policy.required_codes)).select(C).distinct().collect()
    return tuple(sorted(r[C] for r in found))


def expand_requirements(
    cohort: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY, codes: tuple[str, ...] | None = None
) -> DataFrame:
    """Every cohort person paired with every required code (no join: a literal array is exploded)."""
    codes = policy.sorted_codes if codes is None else tuple(sorted(codes))
    if not codes:
        return cohort.select(P, F.lit(None).cast("string").alias(C)).filter(F.lit(False))
    return cohort.select(P, F.explode(F.array(*[F.lit(c) for c in codes])).alias(C))


def missing_requirements(
    pairs: DataFrame, appointments: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Pairs with no appointment of exactly that code, whatever its date or result.

    The appointments are reduced to distinct required pairs before the anti
    join, which combines map-side and leaves at most one row per pair.
    """
    existing = appointments.filter(F.col(C).isin(*policy.required_codes)).select(P, C).distinct()
    return pairs.join(existing, [P, C], "left_anti")


def build_appointments(
    missing: DataFrame, as_of: dt.datetime, policy: SeminarPolicy = DEFAULT_POLICY
) -> DataFrame:
    """The ten-column appointment row for each missing pair, in table column order."""
    null = F.lit(None).cast("string")
    cols: dict[str, Column] = {
        "person_id": F.col(P),
        "appt_date": placeholder_date(C, policy.placeholder_decade),
        "from_time": F.lit(policy.appt_from_time).cast("int"),
        "to_time": F.lit(policy.appt_to_time).cast("int"),
        "reserved_5": null,
        "req_code": F.col(C),
        "result_code": null,
        "reserved_8": null,
        "reserved_9": null,
        "activity_ts": run_clock(as_of),
    }
    return missing.select(*[cols[c].alias(c) for c in APPOINTMENT_COLUMNS])


def attended_pairs(appointments: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """Distinct (person, required code) with a row whose result is exactly the attended result."""
    return (
        appointments.filter(F.col(C).isin(*policy.required_codes) & (F.col("result_code") == policy.attended_result))
        .select(P, C)
        .distinct()
    )


def completion_masks(appointments: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per person with any required appointment: bitmasks of scheduled and attended codes."""
    codes = policy.required_codes
    bit = code_bit(C, codes)
    attended = F.col("result_code") == policy.attended_result
    return (
        appointments.filter(F.col(C).isin(*codes))
        .groupBy(P)
        .agg(
            F.bit_or(bit).alias("scheduled_mask"),
            F.bit_or(F.when(attended, bit).otherwise(F.lit(0).cast("bigint"))).alias("attended_mask"),
        )
    )


def is_complete(mask: Column, policy: SeminarPolicy = DEFAULT_POLICY) -> Column:
    return mask == full_mask(policy.required_codes)


def open_codes(mask: Column, policy: SeminarPolicy = DEFAULT_POLICY) -> Column:
    """Required codes whose bit is not set in ``mask``, ascending."""
    index = {c: i for i, c in enumerate(policy.required_codes)}
    return F.array_compact(
        F.array(*[F.when(~mask_has_code(mask, index[c]), F.lit(c)) for c in policy.sorted_codes])
    )


def completed_all(appointments: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """People who attended every required code; the divisor is the configured code list."""
    return completion_masks(appointments, policy).filter(is_complete(F.col("attended_mask"), policy)).select(P)


def outstanding_requirements(appointments: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """People with a required appointment and the required codes they have not attended.

    A code with no appointment at all is open; complete people are left out.
    """
    return (
        completion_masks(appointments, policy)
        .filter(~is_complete(F.col("attended_mask"), policy))
        .select(P, open_codes(F.col("attended_mask"), policy).alias("open_codes"))
    )


def requirement_progress(appointments: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per required code: distinct people scheduled, attended and still open (zeros included)."""
    spark = appointments.sparkSession
    per_pair = (
        appointments.filter(F.col(C).isin(*policy.required_codes))
        .groupBy(P, C)
        .agg(F.max((F.col("result_code") == policy.attended_result).cast("int")).alias("att"))
    )
    counts = per_pair.groupBy(C).agg(
        F.count(F.lit(1)).alias("scheduled"), F.sum(F.coalesce(F.col("att"), F.lit(0))).cast("bigint").alias("attended")
    )
    codes = spark.createDataFrame([(c,) for c in policy.sorted_codes], f"{C} string")
    # ``counts`` has at most one row per required code: a bound set by the policy.
    return (
        codes.join(F.broadcast(counts), C, "left")
        .select(
            C,
            F.coalesce(F.col("scheduled"), F.lit(0)).cast("bigint").alias("scheduled"),
            F.coalesce(F.col("attended"), F.lit(0)).cast("bigint").alias("attended"),
        )
        .withColumn("open", F.col("scheduled") - F.col("attended"))
    )


def duplicate_appointments(appointments: DataFrame) -> DataFrame:
    """(person, code) pairs with two or more appointment rows, repeated rows counted each time."""
    return (
        appointments.filter(F.col(C).isNotNull())
        .groupBy(P, C)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") >= 2)
    )
