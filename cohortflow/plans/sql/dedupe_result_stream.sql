-- One row per event id (re-delivered copies are identical).
SELECT DISTINCT event_id, ts, person_id, req_code, result_code, source FROM result_updates
