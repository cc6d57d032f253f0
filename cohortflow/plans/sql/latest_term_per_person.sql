-- Greatest non-NULL term per person.
SELECT person_id, max(term_code) AS term_code
FROM learner_history
WHERE term_code IS NOT NULL
GROUP BY person_id
