-- Each transferred course with its institution's source (empty string read as unknown).
SELECT c.person_id, c.institution_seq, c.course_seq,
       (SELECT nullif(i.source_code, '') FROM transfer_institutions i
         WHERE i.person_id = c.person_id AND i.institution_seq = c.institution_seq) AS source_code
FROM transfer_courses c
