WITH spans AS (
    SELECT a.person_id, min(a.activity_ts) AS began, f.ts IS NOT NULL AS finished,
        coalesce(f.ts, (SELECT max(ts) FROM result_updates)) AS ended
    FROM appointments a LEFT JOIN {first_completion_events} f ON f.person_id = a.person_id
    WHERE a.req_code IN ('001', '002', '003', '004') AND month(a.appt_date) = 12 AND day(a.appt_date) = 31
        AND year(a.appt_date) BETWEEN 2091 AND 2094
    GROUP BY a.person_id, f.ts
), timed AS (
    SELECT p.campus, s.finished, CAST(floor(epoch(s.ended - s.began) / 86400) AS INTEGER) AS days
    FROM spans s LEFT JOIN people p ON p.person_id = s.person_id WHERE s.ended > s.began
), steps AS (
    SELECT d.campus, d.days,
        (SELECT count(*) FROM timed r WHERE r.campus IS NOT DISTINCT FROM d.campus AND r.days >= d.days) AS at_risk,
        count(*) AS completed
    FROM timed d WHERE d.finished GROUP BY d.campus, d.days
)
SELECT s.campus, s.days, s.at_risk, s.completed,
    (SELECT product(1 - e.completed / e.at_risk) FROM steps e
     WHERE e.campus IS NOT DISTINCT FROM s.campus AND e.days <= s.days) AS share_open
FROM steps s
