-- Per required code: distinct people scheduled, attended and open.
WITH codes(req_code) AS (VALUES ('001'), ('002'), ('003'), ('004'))
SELECT codes.req_code,
       (SELECT count(DISTINCT person_id) FROM appointments a WHERE a.req_code = codes.req_code) AS scheduled,
       (SELECT count(DISTINCT person_id) FROM appointments a WHERE a.req_code = codes.req_code AND a.result_code = 'ATT') AS attended,
       (SELECT count(DISTINCT person_id) FROM appointments a WHERE a.req_code = codes.req_code)
       - (SELECT count(DISTINCT person_id) FROM appointments a WHERE a.req_code = codes.req_code AND a.result_code = 'ATT') AS open
FROM codes
