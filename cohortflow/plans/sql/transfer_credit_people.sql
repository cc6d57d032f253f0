-- People with a course from a known source other than AP.
SELECT DISTINCT c.person_id
FROM transfer_courses c
JOIN transfer_institutions i ON i.person_id = c.person_id AND i.institution_seq = c.institution_seq
WHERE nullif(i.source_code, '') <> 'AP'
