-- Distinct required pairs with an exactly-ATT row.
SELECT DISTINCT person_id, req_code FROM appointments
WHERE req_code IN ('001', '002', '003', '004') AND result_code = 'ATT'
