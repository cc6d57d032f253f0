-- UG class code at the greatest term not after 999999.
SELECT c.person_id, c.term_code, c.class_code
FROM class_standing c
WHERE c.level_code = 'UG' AND c.term_code <= '999999'
  AND c.term_code = (SELECT max(c2.term_code) FROM class_standing c2
                      WHERE c2.person_id = c.person_id AND c2.level_code = 'UG' AND c2.term_code <= '999999')
