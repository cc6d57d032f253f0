-- Per person of the history, the rules R1-R7 evaluated one by one.
WITH latest AS (SELECT person_id, max(term_code) AS t FROM learner_history GROUP BY person_id),
act AS (SELECT term_code FROM terms
        WHERE substr(term_code, 5, 2) IN ('10', '20', '30', '40') AND end_ts > TIMESTAMP '2026-01-20 00:00:00'),
flags AS (
  SELECT p.person_id,
    coalesce(l.t IN (SELECT term_code FROM act), false) AS r1,
    EXISTS (SELECT 1 FROM learner_history h WHERE h.person_id = p.person_id AND h.term_code = l.t
                                             AND h.student_type IN ('N', 'D')) AS r2,
    NOT EXISTS (SELECT 1 FROM learner_history h WHERE h.person_id = p.person_id AND h.student_type IN ('R', 'F', 'T')) AS r3,
    EXISTS (SELECT 1 FROM learner_history h WHERE h.person_id = p.person_id AND h.student_type = 'D') AS dual,
    coalesce(p.person_id NOT IN (SELECT person_id FROM level_gpa WHERE level_code = 'UG'), false) AS no_ug,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM learner_history h
                            WHERE h.person_id = p.person_id AND h.student_type = 'N')) AS n_new,
    NOT EXISTS (SELECT 1 FROM transfer_courses c
                JOIN transfer_institutions ti ON ti.person_id = c.person_id AND ti.institution_seq = c.institution_seq
                WHERE c.person_id = p.person_id AND nullif(ti.source_code, '') <> 'AP') AS r6,
    coalesce((SELECT cs.class_code FROM class_standing cs
               WHERE cs.person_id = p.person_id AND cs.level_code = 'UG'
                 AND cs.term_code = (SELECT max(c2.term_code) FROM class_standing c2
                                      WHERE c2.person_id = p.person_id AND c2.level_code = 'UG'
                                        AND c2.term_code <= '999999')) = 'FR', false) AS r7
  FROM (SELECT DISTINCT person_id FROM learner_history) p
  LEFT JOIN latest l ON l.person_id = p.person_id
)
SELECT person_id,
  list_filter([
    CASE WHEN NOT r1 THEN 'R1' END,
    CASE WHEN NOT r2 THEN 'R2' END,
    CASE WHEN NOT r3 THEN 'R3' END,
    CASE WHEN NOT (no_ug OR dual) THEN 'R4' END,
    CASE WHEN NOT (n_new <= 1 OR dual) THEN 'R5' END,
    CASE WHEN NOT r6 THEN 'R6' END,
    CASE WHEN NOT r7 THEN 'R7' END], lambda x: x IS NOT NULL) AS failed
FROM flags
