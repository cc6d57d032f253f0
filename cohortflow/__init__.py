"""cohortflow: required-activity tracking for large populations on Spark.

A person who must complete a fixed set of activities (for example, the four
seminars new students attend before they may register) moves through three
data jobs:

* **seeding** selects the cohort from effective-dated records and appends the
  requirement rows that are still missing, without ever duplicating them;
* **release** sweeps account holds and lifts those whose owner has completed
  everything, in batch or continuously from a stream of result changes;
* **notices** render staged reminder messages for people with open
  requirements and place holds on them from a cutoff onward.

Every job is a DataFrame plan built from built-in Spark expressions, so
Catalyst prunes, pushes down and partitions it; nothing person-level passes
through the Spark driver.
"""

from cohortflow.policy import SeminarPolicy, DEFAULT_POLICY

__all__ = ["SeminarPolicy", "DEFAULT_POLICY"]
