-- Rule R4 per person with its parts; a NULL key among UG GPA rows fails the first branch for all.
WITH parts AS (
  SELECT p.person_id,
         EXISTS (SELECT 1 FROM level_gpa g WHERE g.person_id = p.person_id AND g.level_code = 'UG') AS has_ug_gpa,
         EXISTS (SELECT 1 FROM learner_history d WHERE d.person_id = p.person_id AND d.student_type = 'D') AS ever_dual,
         EXISTS (SELECT 1 FROM level_gpa g WHERE g.person_id IS NULL AND g.level_code = 'UG') AS null_ug_key
  FROM (SELECT DISTINCT person_id FROM learner_history) p
)
SELECT person_id, has_ug_gpa, ever_dual, null_ug_key,
       ever_dual OR (NOT has_ug_gpa AND NOT null_ug_key) AS passes
FROM parts
