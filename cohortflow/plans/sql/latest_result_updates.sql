-- The last event per (person, code) by (ts, event_id), NULL results kept.
SELECT person_id, req_code, event_id, ts, result_code
FROM (SELECT DISTINCT * FROM result_updates)
QUALIFY row_number() OVER (PARTITION BY person_id, req_code ORDER BY ts DESC, event_id DESC) = 1
