-- People whose latest active-term application is a first-time pair.
SELECT DISTINCT person_id FROM (WITH kept AS (SELECT person_id, appl_no, term_code, admit_code, student_type FROM applications
              WHERE term_code IN (SELECT term_code FROM terms WHERE substr(term_code, 5, 2) IN ('10', '20', '30', '40') AND end_ts > TIMESTAMP '2026-01-20 00:00:00'))
SELECT * FROM kept k
WHERE k.appl_no = (SELECT max(k2.appl_no) FROM kept k2 WHERE k2.person_id = k.person_id)) la
WHERE (admit_code = 'FR' AND student_type = 'N') OR (admit_code = 'DE' AND student_type = 'D')
