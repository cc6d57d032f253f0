-- Per person with a seminar hold and open code, records that read as attendance, by kind.
WITH state AS {apply_result_updates},
results AS (
  SELECT DISTINCT *, coalesce(regexp_full_match(result_code, '[ \t\r\n]*[Aa][Tt][Tt][ \t\r\n]*'), false) AS attended
  FROM result_updates),
open_pairs AS (
  SELECT person_id, req_code
  FROM (SELECT DISTINCT person_id FROM state WHERE req_code IN ('001', '002', '003', '004')),
       (VALUES ('001'), ('002'), ('003'), ('004')) AS codes(req_code)
  WHERE (person_id, req_code) NOT IN (SELECT (person_id, req_code) FROM state WHERE result_code = 'ATT' AND req_code IS NOT NULL)
    AND person_id IN (SELECT person_id FROM holds WHERE hold_code = '99')),
evidence AS (
  SELECT person_id, req_code, 'misspelt' AS kind, activity_ts AS seen
  FROM (SELECT DISTINCT * FROM state WHERE regexp_full_match(result_code, '[ \t\r\n]*[Aa][Tt][Tt][ \t\r\n]*'))
  UNION ALL
  SELECT person_id, req_code, 'unmatched', ts FROM results r
  WHERE attended AND NOT EXISTS (SELECT 1 FROM state s WHERE s.person_id = r.person_id AND s.req_code = r.req_code)
  UNION ALL
  SELECT person_id, req_code, 'replaced', ts FROM results r
  WHERE attended AND EXISTS (SELECT 1 FROM state s WHERE s.person_id = r.person_id AND s.req_code = r.req_code)
    AND (ts, event_id) < (SELECT max((ts, event_id)) FROM results l
                          WHERE l.person_id = r.person_id AND l.req_code = r.req_code AND NOT l.attended))
SELECT person_id, req_code, kind, count(*) AS records, max(seen) AS last_ts
FROM evidence JOIN open_pairs USING (person_id, req_code)
GROUP BY person_id, req_code, kind
