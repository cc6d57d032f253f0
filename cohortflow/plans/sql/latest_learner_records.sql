-- Distinct (person, term, type) rows at each person's greatest term.
SELECT DISTINCT h.person_id, h.term_code, h.student_type
FROM learner_history h
JOIN (SELECT person_id, max(term_code) AS t FROM learner_history GROUP BY person_id) l
  ON h.person_id = l.person_id AND h.term_code = l.t
