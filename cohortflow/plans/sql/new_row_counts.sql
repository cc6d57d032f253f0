-- Distinct new-type rows per person of the history, 0 when none.
SELECT p.person_id, coalesce(n.c, 0) AS new_rows
FROM (SELECT DISTINCT person_id FROM learner_history) p
LEFT JOIN (
  SELECT person_id, count(*) AS c
  FROM (SELECT DISTINCT * FROM learner_history WHERE student_type = 'N')
  GROUP BY person_id
) n ON n.person_id = p.person_id
