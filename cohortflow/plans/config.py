"""Parameters of the current seminar cycle (Spring 2026 pre-registration).

A run is reproducible because the clock is a parameter: every job takes
``as_of`` and the notice schedule explicitly; these are the defaults the
runners use.
"""

from __future__ import annotations

import datetime as dt

# The run time: the term cutoff and the stamp on created rows.
AS_OF = dt.datetime(2026, 1, 20)
# Seminar holds are placed from this time onward.
HOLD_CUTOFF = dt.datetime(2026, 1, 12)
# The season's weekly runs: the first one and their number; the last is at AS_OF.
FIRST_RUN, WEEKLY_RUNS = dt.datetime(2025, 8, 19), 23
# When chances to complete before the cutoff are estimated: with the last reminders.
ESTIMATE_AT = dt.datetime(2025, 12, 1)
# Start of each notice stage; stage 4 coincides with the hold cutoff.
NOTICE_STAGE_STARTS = {
    1: dt.datetime(2025, 10, 6),
    2: dt.datetime(2025, 11, 3),
    3: dt.datetime(2025, 12, 1),
    4: dt.datetime(2026, 1, 12),
}
# The kiosk whose results proved wrong.
FAULTY_SOURCE = "kiosk-02"
