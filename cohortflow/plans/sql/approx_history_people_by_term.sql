-- Exact people per latest term (the query estimates these within 5%).
SELECT t AS term_code, count(*) AS people_estimate
FROM (SELECT person_id, max(term_code) AS t FROM learner_history GROUP BY person_id)
WHERE t IS NOT NULL GROUP BY t
