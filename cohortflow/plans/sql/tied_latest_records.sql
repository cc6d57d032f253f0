-- People whose latest term carries two or more distinct types, NULL counted as one value.
SELECT h.person_id, l.t AS term_code,
       count(DISTINCT h.student_type) + max(CASE WHEN h.student_type IS NULL THEN 1 ELSE 0 END) AS type_count
FROM learner_history h
JOIN (SELECT person_id, max(term_code) AS t FROM learner_history GROUP BY person_id) l
  ON h.person_id = l.person_id AND h.term_code = l.t
GROUP BY h.person_id, l.t
HAVING count(DISTINCT h.student_type) + max(CASE WHEN h.student_type IS NULL THEN 1 ELSE 0 END) >= 2
