-- Defect counts of the raw inputs.
SELECT 'learner_history' AS table_name, 'null_person_id' AS check_name, count(*) FILTER (WHERE person_id IS NULL) AS bad_rows FROM learner_history
UNION ALL SELECT 'learner_history', 'repeated_row', (SELECT count(*) FROM learner_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM learner_history))
UNION ALL SELECT 'learner_history', 'null_term_code', (SELECT count(*) FROM learner_history WHERE term_code IS NULL)
UNION ALL SELECT 'appointments', 'null_person_id', (SELECT count(*) FROM appointments WHERE person_id IS NULL)
UNION ALL SELECT 'appointments', 'repeated_row', (SELECT count(*) FROM appointments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM appointments))
UNION ALL SELECT 'appointments', 'null_req_code', (SELECT count(*) FROM appointments WHERE req_code IS NULL)
UNION ALL SELECT 'transfer_institutions', 'duplicate_key', (SELECT count(*) FROM transfer_institutions) - (SELECT count(*) FROM (SELECT DISTINCT person_id, institution_seq FROM transfer_institutions))
UNION ALL SELECT 'transfer_institutions', 'empty_source_code', (SELECT count(*) FROM transfer_institutions WHERE source_code = '')
UNION ALL SELECT 'result_updates', 'redelivered', (SELECT count(*) FROM result_updates) - (SELECT count(DISTINCT event_id) FROM result_updates)
UNION ALL SELECT 'holds', 'duplicate_hold_id', (SELECT count(*) FROM holds) - (SELECT count(DISTINCT hold_id) FROM holds)
UNION ALL SELECT 'class_standing', 'duplicate_key', (SELECT count(*) FROM class_standing) - (SELECT count(*) FROM (SELECT DISTINCT person_id, level_code, term_code FROM class_standing))
