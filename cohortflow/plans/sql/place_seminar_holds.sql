-- A new hold for each open person without one, numbered from the greatest hold id.
WITH unheld AS (SELECT person_id FROM {outstanding_requirements} EXCEPT SELECT person_id FROM holds WHERE hold_code = '99')
SELECT person_id + (SELECT coalesce(max(hold_id), 0) FROM holds) AS hold_id, person_id, '99' AS hold_code,
       TIMESTAMP '2026-01-20 00:00:00' AS from_ts
FROM unheld
