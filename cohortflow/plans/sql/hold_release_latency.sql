-- Per day, how long after the completing event the batch that releases the hold was done.
WITH completing AS (
  SELECT DISTINCT person_id, event_id FROM {stream_hold_releases}
  WHERE person_id NOT IN (SELECT person_id FROM appointments
                          WHERE result_code = 'ATT' AND req_code IN ('001', '002', '003', '004')
                          GROUP BY person_id HAVING count(DISTINCT req_code) = 4)),
timed AS (
  SELECT person_id, u.ts,
         (epoch_us((SELECT min(finished_ts) FROM stream_batches WHERE last_event_id >= c.event_id)) - epoch_us(u.ts)) / 1e6 AS seconds
  FROM completing c JOIN (SELECT DISTINCT event_id, ts FROM result_updates) u USING (event_id))
SELECT CAST(ts AS DATE) AS day, count(seconds) AS released, count(*) - count(seconds) AS pending,
       avg(seconds) AS mean_seconds, quantile_disc(seconds, 0.95) AS p95_seconds, max(seconds) AS max_seconds
FROM timed GROUP BY day
