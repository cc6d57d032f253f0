-- Appointments after the whole log: the last event of each (person, code) sets the result.
SELECT a.person_id, a.appt_date, a.from_time, a.to_time, a.reserved_5, a.req_code,
       CASE WHEN l.person_id IS NOT NULL THEN l.result_code ELSE a.result_code END AS result_code,
       a.reserved_8, a.reserved_9, a.activity_ts
FROM appointments a
LEFT JOIN (SELECT person_id, req_code, event_id, ts, result_code
FROM (SELECT DISTINCT * FROM result_updates)
QUALIFY row_number() OVER (PARTITION BY person_id, req_code ORDER BY ts DESC, event_id DESC) = 1) l ON l.person_id = a.person_id AND l.req_code = a.req_code
