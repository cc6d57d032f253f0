-- Exact open people per campus (the query estimates these within 5%).
WITH codes(c) AS (VALUES ('001'), ('002'), ('003'), ('004')),
ppl AS (SELECT DISTINCT person_id FROM appointments WHERE req_code IN ('001', '002', '003', '004')),
open AS (SELECT p.person_id, list_sort(list(codes.c)) AS open_codes FROM ppl p, codes
         WHERE NOT EXISTS (SELECT 1 FROM appointments a
                           WHERE a.person_id = p.person_id AND a.req_code = codes.c AND a.result_code = 'ATT')
         GROUP BY p.person_id)
SELECT pe.campus, count(*) AS people_estimate
FROM open o LEFT JOIN people pe ON pe.person_id = o.person_id
GROUP BY pe.campus
