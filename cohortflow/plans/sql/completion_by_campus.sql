-- Tracked people per campus: those with nothing outstanding are complete.
WITH tracked AS (SELECT DISTINCT person_id FROM appointments WHERE req_code IN ('001', '002', '003', '004'))
SELECT p.campus, count(*) AS tracked, count(c.person_id) AS complete, count(*) - count(c.person_id) AS open
FROM tracked t
LEFT JOIN {completed_all_seminars} c ON c.person_id = t.person_id
LEFT JOIN people p ON p.person_id = t.person_id
GROUP BY p.campus
