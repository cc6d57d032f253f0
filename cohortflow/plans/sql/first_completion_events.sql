-- Replay in (ts, event_id) order: first event after which all four codes stand attended.
WITH
e AS (SELECT DISTINCT event_id, ts, person_id, req_code, result_code FROM result_updates),
first_ev AS (SELECT event_id, ts FROM e ORDER BY ts, event_id LIMIT 1),
init AS (
  SELECT person_id,
         bool_or(req_code = '001') AS s1, bool_or(req_code = '002') AS s2,
         bool_or(req_code = '003') AS s3, bool_or(req_code = '004') AS s4,
         coalesce(bool_or(req_code = '001' AND result_code = 'ATT'), false) AS a1,
         coalesce(bool_or(req_code = '002' AND result_code = 'ATT'), false) AS a2,
         coalesce(bool_or(req_code = '003' AND result_code = 'ATT'), false) AS a3,
         coalesce(bool_or(req_code = '004' AND result_code = 'ATT'), false) AS a4
  FROM appointments GROUP BY person_id),
cand AS (SELECT * FROM init WHERE s1 AND s2 AND s3 AND s4),
st AS (
  SELECT e.person_id, e.event_id, e.ts,
    coalesce(last_value(CASE WHEN e.req_code = '001' THEN coalesce(e.result_code = 'ATT', false) END IGNORE NULLS) OVER w, c.a1) AS c1,
    coalesce(last_value(CASE WHEN e.req_code = '002' THEN coalesce(e.result_code = 'ATT', false) END IGNORE NULLS) OVER w, c.a2) AS c2,
    coalesce(last_value(CASE WHEN e.req_code = '003' THEN coalesce(e.result_code = 'ATT', false) END IGNORE NULLS) OVER w, c.a3) AS c3,
    coalesce(last_value(CASE WHEN e.req_code = '004' THEN coalesce(e.result_code = 'ATT', false) END IGNORE NULLS) OVER w, c.a4) AS c4
  FROM e JOIN cand c ON c.person_id = e.person_id
  WINDOW w AS (PARTITION BY e.person_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
later AS (SELECT person_id, event_id, ts FROM st WHERE c1 AND c2 AND c3 AND c4
          QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY ts, event_id) = 1),
firsts AS (
  SELECT c.person_id, f.event_id, f.ts FROM cand c, first_ev f WHERE c.a1 AND c.a2 AND c.a3 AND c.a4
  UNION ALL
  SELECT l.person_id, l.event_id, l.ts FROM later l
  WHERE l.person_id NOT IN (SELECT person_id FROM cand WHERE a1 AND a2 AND a3 AND a4))
SELECT person_id, event_id, ts FROM firsts
