-- People with any returning, former or transfer row, in any term.
SELECT DISTINCT person_id FROM learner_history WHERE student_type IN ('R', 'F', 'T')
