-- Per open person, the last notice since stage 1 last began and whether the current stage's is due.
WITH started AS (SELECT * FROM notice_calendar WHERE start_ts <= TIMESTAMP '2026-01-20'),
season AS (SELECT arg_max(stage, start_ts) AS stage, max(start_ts) FILTER (stage = 1) AS began FROM started),
last AS (
  SELECT person_id, arg_max(sent_notices.stage, (sent_ts, notice_id)) AS last_stage, max(sent_ts) AS last_sent_ts
  FROM sent_notices, season
  WHERE sent_notices.stage IS NOT NULL AND sent_ts BETWEEN coalesce(began, sent_ts) AND TIMESTAMP '2026-01-20'
  GROUP BY person_id)
SELECT o.person_id, stage, last_stage, last_sent_ts,
       coalesce(last_stage, 0) < stage
         AND coalesce('seminar_notice_' || stage || '_camp_' || campus IN (SELECT id FROM templates WHERE id IS NOT NULL), false) AS due
FROM {outstanding_requirements} o CROSS JOIN season
LEFT JOIN people USING (person_id) LEFT JOIN last USING (person_id)
WHERE stage IS NOT NULL
