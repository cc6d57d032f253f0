-- The appointments that seeding appends: one for each missing pair, on the placeholder date of its code.
SELECT person_id, CAST('209' || substr(req_code, 3, 1) || '-12-31' AS DATE) AS appt_date,
       1230 AS from_time, 1700 AS to_time, CAST(NULL AS VARCHAR) AS reserved_5, req_code,
       CAST(NULL AS VARCHAR) AS result_code, CAST(NULL AS VARCHAR) AS reserved_8, CAST(NULL AS VARCHAR) AS reserved_9,
       TIMESTAMP '2026-01-20 00:00:00' AS activity_ts
FROM {missing_requirements}
