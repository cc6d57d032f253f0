-- Per campus, how many people first attended seminars in each order: chains grow by one later seminar at a time.
WITH RECURSIVE firsts AS (
  SELECT person_id, req_code, min({'ts': ts, 'event_id': event_id}) AS moment FROM result_updates
  WHERE result_code = 'ATT' AND req_code IN ('001', '002', '003', '004') GROUP BY ALL),
chains AS (
  SELECT person_id, [req_code] AS codes, moment FROM firsts
  UNION ALL
  SELECT c.person_id, list_append(c.codes, f.req_code), f.moment FROM chains c JOIN firsts f ON f.person_id = c.person_id AND f.moment > c.moment)
SELECT campus, codes, count(*) AS people FROM chains LEFT JOIN people USING (person_id) WHERE len(codes) > 1 GROUP BY ALL
