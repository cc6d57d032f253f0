-- Per campus and required code, people with a required appointment who have not attended that code.
WITH codes(c) AS (VALUES ('001'), ('002'), ('003'), ('004')),
ppl AS (SELECT DISTINCT person_id FROM appointments WHERE req_code IN ('001', '002', '003', '004')),
open_pairs AS (
  SELECT p.person_id, codes.c AS req_code FROM ppl p, codes
  WHERE NOT EXISTS (SELECT 1 FROM appointments a
                    WHERE a.person_id = p.person_id AND a.req_code = codes.c AND a.result_code = 'ATT'))
SELECT pe.campus, o.req_code, count(*) AS people
FROM open_pairs o LEFT JOIN people pe ON pe.person_id = o.person_id
GROUP BY pe.campus, o.req_code
