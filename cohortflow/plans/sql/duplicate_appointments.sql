-- (person, code) pairs with two or more rows.
SELECT person_id, req_code, count(*) AS rows
FROM appointments WHERE req_code IS NOT NULL
GROUP BY person_id, req_code HAVING count(*) >= 2
