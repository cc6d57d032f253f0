-- Eligible people times the four codes.
SELECT e.person_id, codes.req_code
FROM {eligible_cohort} e, (VALUES ('001'), ('002'), ('003'), ('004')) AS codes(req_code)
