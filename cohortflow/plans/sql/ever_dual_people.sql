-- People with any dual-enrolled row.
SELECT DISTINCT person_id FROM learner_history WHERE student_type = 'D'
