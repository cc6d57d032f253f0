-- Events whose ts precedes the greatest ts of earlier-arrived (smaller id) events.
WITH e AS (SELECT DISTINCT event_id, person_id, req_code, ts FROM result_updates),
m AS (SELECT *, max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM e)
SELECT event_id, person_id, req_code, ts,
       CAST(floor((epoch_us(prev) - epoch_us(ts)) / 1000000) AS BIGINT) AS behind_seconds
FROM m WHERE prev > ts
