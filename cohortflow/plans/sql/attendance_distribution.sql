-- Per campus, people with a required appointment by how many distinct required codes they attended.
WITH tracked AS (SELECT DISTINCT person_id FROM appointments WHERE req_code IN ('001', '002', '003', '004')),
att AS (SELECT person_id, count(DISTINCT req_code) AS n FROM appointments
        WHERE req_code IN ('001', '002', '003', '004') AND result_code = 'ATT' GROUP BY person_id)
SELECT pe.campus, CAST(coalesce(att.n, 0) AS INTEGER) AS attended_count, count(*) AS people
FROM tracked t
LEFT JOIN att ON att.person_id = t.person_id
LEFT JOIN people pe ON pe.person_id = t.person_id
GROUP BY pe.campus, coalesce(att.n, 0)
