-- Holds, people and releasable holds per code.
SELECT hold_code, count(*) AS holds, count(DISTINCT person_id) AS people, sum(CASE WHEN released THEN 1 ELSE 0 END) AS releasable
FROM {release_seminar_holds} GROUP BY hold_code
