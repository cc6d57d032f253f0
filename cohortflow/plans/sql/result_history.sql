-- Each result's span of validity, as known in each period: every later result is tried as its end.
WITH known AS (
  SELECT person_id, req_code, event_id, result_code, ts,
         (SELECT min(finished_ts) FROM stream_batches WHERE last_event_id >= u.event_id) AS known
  FROM (SELECT DISTINCT * FROM result_updates WHERE req_code IN ('001', '002', '003', '004')) u
  WHERE (person_id, req_code) IN (SELECT (person_id, req_code) FROM appointments WHERE req_code IS NOT NULL)),
events AS (SELECT * FROM known WHERE known IS NOT NULL),
ends AS (
  SELECT e.event_id, greatest(e.known, f.known) AS since, min(f.ts) AS ends
  FROM events e JOIN events f ON f.person_id = e.person_id AND f.req_code = e.req_code
   AND (f.ts > e.ts OR f.ts = e.ts AND f.event_id > e.event_id)
  GROUP BY ALL
  UNION ALL SELECT event_id, known, NULL FROM events),
moments AS (SELECT event_id, since, min(ends) AS ends FROM ends GROUP BY ALL),
running AS (SELECT event_id, since, min(ends) OVER (PARTITION BY event_id ORDER BY since) AS valid_to FROM moments),
changes AS (
  SELECT *, row_number() OVER w = 1 OR valid_to IS DISTINCT FROM lag(valid_to) OVER w AS changed
  FROM running WINDOW w AS (PARTITION BY event_id ORDER BY since)),
periods AS (
  SELECT event_id, valid_to, since AS known_from, lead(since) OVER (PARTITION BY event_id ORDER BY since) AS known_to
  FROM changes WHERE changed)
SELECT person_id, req_code, event_id, result_code, ts AS valid_from, valid_to, known_from, known_to
FROM periods JOIN events USING (event_id) WHERE valid_to IS NULL OR valid_to > ts
