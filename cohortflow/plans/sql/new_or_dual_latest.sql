-- Latest term active and some row at it of type N or D.
SELECT DISTINCT h.person_id, h.term_code
FROM learner_history h
JOIN (SELECT person_id, max(term_code) AS t FROM learner_history GROUP BY person_id) l
  ON h.person_id = l.person_id AND h.term_code = l.t
WHERE h.student_type IN ('N', 'D')
  AND h.term_code IN (SELECT term_code FROM terms
                      WHERE substr(term_code, 5, 2) IN ('10', '20', '30', '40')
                        AND end_ts > TIMESTAMP '2026-01-20 00:00:00')
