-- Pairs that no appointment covers.
SELECT person_id, req_code FROM {requirement_pairs}
EXCEPT SELECT person_id, req_code FROM appointments
