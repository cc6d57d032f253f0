-- First-time freshmen: one summary row per person from each table, then the seven rules as one filter.
WITH history AS (
  SELECT person_id, max(term_code) AS last_term,
         max(CASE WHEN student_type IN ('N', 'D') THEN term_code END) AS last_entry_term,
         sum(CASE WHEN student_type IN ('R', 'F', 'T') THEN 1 ELSE 0 END) AS earlier_study,
         sum(CASE WHEN student_type = 'N' THEN 1 ELSE 0 END) AS entries,
         sum(CASE WHEN student_type = 'D' THEN 1 ELSE 0 END) AS dual
  FROM (SELECT DISTINCT * FROM learner_history) GROUP BY person_id),
grades AS (SELECT person_id, count(*) AS n FROM level_gpa WHERE level_code = 'UG' GROUP BY person_id),
credit AS (
  SELECT c.person_id, count(*) AS n
  FROM transfer_courses c JOIN transfer_institutions i ON i.person_id = c.person_id AND i.institution_seq = c.institution_seq
  WHERE i.source_code NOT IN ('', 'AP') GROUP BY c.person_id),
standing AS (
  SELECT person_id, class_code FROM class_standing WHERE level_code = 'UG' AND term_code <= '999999'
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY term_code DESC) = 1)
SELECT h.person_id
FROM history h
JOIN terms t ON t.term_code = h.last_term
JOIN standing s ON s.person_id = h.person_id
LEFT JOIN grades g ON g.person_id = h.person_id
LEFT JOIN credit c ON c.person_id = h.person_id
WHERE substr(t.term_code, 5, 2) IN ('10', '20', '30', '40') AND t.end_ts > TIMESTAMP '2026-01-20 00:00:00'
  AND h.last_entry_term = h.last_term
  AND h.earlier_study = 0
  AND (h.dual > 0 OR (h.entries <= 1 AND g.n IS NULL AND (SELECT count(*) FROM grades WHERE person_id IS NULL) = 0))
  AND c.n IS NULL
  AND s.class_code = 'FR'
