-- Events matching no appointment of the same person and exact code.
SELECT DISTINCT event_id, person_id, req_code, result_code
FROM result_updates r
WHERE NOT EXISTS (SELECT 1 FROM appointments a WHERE a.person_id = r.person_id AND a.req_code = r.req_code)
