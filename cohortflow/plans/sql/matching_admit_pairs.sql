-- Applications whose (admit, type) is exactly (FR, N) or (DE, D).
SELECT person_id, appl_no, term_code, admit_code, student_type
FROM applications
WHERE (admit_code = 'FR' AND student_type = 'N') OR (admit_code = 'DE' AND student_type = 'D')
