"""People who probably registered more than once, and what counts for them together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.requirements import completion_masks, is_complete
from cohortflow.functions import mask_has_code
from cohortflow.policy import DEFAULT_POLICY, SeminarPolicy
from cohortflow.sources.workspace import checkpoint_root

P = "person_id"
MAX_EDITS = 2  # between two spellings of a name
MAX_SHARING = 10  # more people than this do not share an email or phone of their own: it is a filler


def _or_null(text: Column) -> Column:
    return F.when(text != "", text)


def probable_duplicates(registrations: DataFrame, max_edits: int = MAX_EDITS, max_sharing: int = MAX_SHARING) -> DataFrame:
    """Pairs (``a`` < ``b``) born on one day, with almost the same name and the same email or phone.

    Names are compared in lower case without white space, emails in lower case
    and trimmed, phones by their digits. What is missing matches nothing. Only
    people who share a contact are compared, and no contact links more than
    ``max_sharing`` people, so no group of candidates is large.
    """
    space = r"(?U)\s+"
    typed = registrations.select(
        P,
        "birth_date",
        _or_null(F.regexp_replace(F.lower("full_name"), space, "")).alias("name"),
        F.explode(F.array(
            F.struct(F.lit("email").alias("kind"), _or_null(F.regexp_replace(F.lower("email"), rf"{space}$|^{space}", "")).alias("value")),
            F.struct(F.lit("phone").alias("kind"), _or_null(F.regexp_replace("phone", "[^0-9]", "")).alias("value")),
        )).alias("contact"),
    ).select(P, "birth_date", "name", "contact.*").filter("value is not null")
    fillers = typed.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("people")).filter(F.col("people") > max_sharing)
    own = typed.join(fillers, ["kind", "value"], "left_anti").filter("birth_date is not null and name is not null")
    side = lambda name: own.select("kind", "value", "birth_date", F.col(P).alias(name), F.col("name").alias(f"{name}_name"))
    return (
        side("a").join(side("b"), ["kind", "value", "birth_date"])
        .filter((F.col("a") < F.col("b")) & (F.levenshtein("a_name", "b_name") <= max_edits))
        .select("a", "b").distinct()
    )


def linked_groups(links: DataFrame) -> DataFrame:
    """``person_id`` and ``group_id``, the least person reachable over ``links`` (``a``, ``b``), for all linked people.

    Everyone takes the least group among their neighbours', then that group's
    own group, until nobody's changes. So even long chains need few rounds.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    groups = both.groupBy(F.col("a").alias(P)).agg(F.least(F.min("b"), F.first("a")).alias("group_id")).checkpoint()
    while True:
        near = both.join(groups, F.col("b") == F.col(P)).groupBy("a").agg(F.min("group_id").alias("near"))
        lower = groups.join(near, F.col(P) == F.col("a")).select(P, F.col("group_id").alias("old"), F.least("group_id", "near").alias("next"))
        jump = groups.select(F.col(P).alias("next"), F.col("group_id").alias("jump"))
        after = lower.join(jump, "next").select(P, "old", F.least("next", "jump").alias("group_id")).checkpoint()
        groups = after.drop("old")
        if after.filter("group_id != old").isEmpty():
            return groups


def merge_duplicate_people(
    registrations: DataFrame, appointments: DataFrame, holds: DataFrame, policy: SeminarPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Per person with a probable duplicate: the group, what it has attended together, and the holds that fall away by it."""
    groups = linked_groups(probable_duplicates(registrations))
    masks = completion_masks(appointments, policy).select(P, "attended_mask")
    together = groups.join(masks, P, "left").groupBy("group_id").agg(F.coalesce(F.bit_or("attended_mask"), F.lit(0).cast("long")).alias("mask"))
    own_holds = holds.filter(F.col("hold_code") == policy.seminar_hold).groupBy(P).agg(F.count(F.lit(1)).alias("holds"))
    index = {c: i for i, c in enumerate(policy.required_codes)}
    attended = F.array_compact(F.array(*[F.when(mask_has_code(F.col("mask"), index[c]), F.lit(c)) for c in policy.sorted_codes]))
    return groups.join(together, "group_id").join(own_holds, P, "left").select(
        P,
        "group_id",
        attended.alias("attended"),
        F.when(is_complete(F.col("mask"), policy), F.coalesce("holds", F.lit(0))).otherwise(0).cast("long").alias("releasable"),
    )
