-- Every hold with code 99, no date test.
SELECT hold_id, person_id FROM holds WHERE hold_code = '99'
