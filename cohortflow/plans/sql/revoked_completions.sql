-- First completions of people who are not complete after the whole log.
WITH firsts AS {first_completion_events},
final AS (WITH appointments AS {apply_result_updates} SELECT * FROM {completed_all_seminars})
SELECT f.person_id, f.event_id FROM firsts f LEFT JOIN final c ON c.person_id = f.person_id WHERE c.person_id IS NULL
