"""Codes and constants of the seminar process, gathered in one frozen object.

Every operator takes a ``policy`` argument defaulting to :data:`DEFAULT_POLICY`,
so the same plans serve any "these people must complete these things" process
by passing different codes.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SeminarPolicy:
    # The four required seminar codes; leading zeros are significant.
    required_codes: tuple[str, ...] = ("001", "002", "003", "004")
    # Appointment result that counts as attendance.
    attended_result: str = "ATT"
    # Account hold code that blocks registration until all seminars are attended.
    seminar_hold: str = "99"
    # Term-code suffixes (characters 5-6) of regular terms.
    regular_term_suffixes: tuple[str, ...] = ("10", "20", "30", "40")
    # Student types: new first-time, dual-enrolled; returning, former, transfer.
    cohort_types: tuple[str, ...] = ("N", "D")
    prior_types: tuple[str, ...] = ("R", "F", "T")
    new_type: str = "N"
    dual_type: str = "D"
    # GPA level whose records disqualify a never-dual-enrolled person.
    gpa_level: str = "UG"
    # Transfer-credit source that does not disqualify (advanced placement).
    exempt_source: str = "AP"
    # Class-standing lookup: level, latest term allowed, freshman class code.
    class_level: str = "UG"
    class_term: str = "999999"
    freshman_class: str = "FR"
    # Application (admit code, student type) pairs of first-time applicants.
    admit_pairs: tuple[tuple[str, str], ...] = (("FR", "N"), ("DE", "D"))
    # Seeded appointment rows: placeholder times (HHMM) and the decade whose
    # year gets the last digit of the code added (31 December 2091-2094).
    appt_from_time: int = 1230
    appt_to_time: int = 1700
    placeholder_decade: int = 2090

    def __post_init__(self) -> None:
        if not self.required_codes:
            raise ValueError("at least one required code is needed")
        if len(set(self.required_codes)) != len(self.required_codes):
            raise ValueError("required codes must be distinct")
        if len(self.required_codes) > 62:
            raise ValueError("at most 62 required codes fit the completion bitmask")

    @property
    def sorted_codes(self) -> tuple[str, ...]:
        return tuple(sorted(self.required_codes))


DEFAULT_POLICY = SeminarPolicy()
