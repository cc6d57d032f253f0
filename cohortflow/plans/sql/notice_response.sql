-- Per stage and campus, notices answered by an attended seminar before the person's next notice.
WITH notices AS (
  SELECT *, lead(sent_ts) OVER (PARTITION BY person_id ORDER BY sent_ts, notice_id) AS next_ts
  FROM (SELECT DISTINCT * FROM sent_notices)
  WHERE stage IS NOT NULL AND sent_ts >= (SELECT min(ts) FROM result_updates)),
answered AS (
  SELECT n.*, (SELECT min(ts) FROM result_updates u
               WHERE u.person_id = n.person_id AND req_code IN ('001', '002', '003', '004') AND result_code = 'ATT'
                 AND ts > n.sent_ts AND ts <= coalesce(n.next_ts, TIMESTAMP '9999-01-01')) AS answer
  FROM notices n)
SELECT stage, campus, count(*) AS notices, count(answer) AS answered,
       avg(epoch_us(answer) - epoch_us(sent_ts)) / 86400e6 AS mean_days
FROM answered LEFT JOIN people USING (person_id)
GROUP BY stage, campus
