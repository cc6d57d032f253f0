-- More than one distinct new-type row and no dual-enrolled row.
SELECT person_id, count(*) AS new_rows
FROM (SELECT DISTINCT * FROM learner_history WHERE student_type = 'N') n
WHERE NOT EXISTS (SELECT 1 FROM learner_history d WHERE d.person_id = n.person_id AND d.student_type = 'D')
GROUP BY person_id
HAVING count(*) > 1
