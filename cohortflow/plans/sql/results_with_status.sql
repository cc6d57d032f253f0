WITH begun AS (
    SELECT e.event_id, max(h.term_code) AS term_code
    FROM (SELECT DISTINCT event_id, person_id, ts FROM result_updates) e
    JOIN learner_history h ON h.person_id = e.person_id
    JOIN terms t ON t.term_code = h.term_code AND t.start_ts <= e.ts
    GROUP BY e.event_id
)
SELECT DISTINCT e.event_id, e.person_id, e.req_code, e.result_code, e.ts, b.term_code,
    CASE WHEN b.term_code IS NOT NULL THEN coalesce((
        SELECT list_sort(list(DISTINCT h.student_type)) FROM learner_history h
        WHERE h.person_id = e.person_id AND h.term_code = b.term_code AND h.student_type IS NOT NULL), []) END AS student_types
FROM result_updates e LEFT JOIN begun b ON b.event_id = e.event_id
