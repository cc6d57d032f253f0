-- Distinct people of the learner history.
SELECT DISTINCT person_id FROM learner_history
