WITH whole AS (SELECT * FROM {replay_hold_releases} r),
other_complete AS (
    WITH result_updates AS (SELECT * FROM result_updates WHERE source IS DISTINCT FROM 'kiosk-02')
    SELECT person_id FROM {first_completion_events} f
    UNION SELECT person_id FROM {completed_all_seminars} c
), other_open AS (
    WITH result_updates AS (SELECT * FROM result_updates WHERE source IS DISTINCT FROM 'kiosk-02'),
    appointments AS (SELECT * FROM {apply_result_updates} a)
    SELECT * FROM {outstanding_requirements} o
)
SELECT w.hold_id, w.person_id, w.event_id, w.ts, o.open_codes
FROM whole w JOIN other_open o ON o.person_id = w.person_id
WHERE w.person_id NOT IN (SELECT person_id FROM other_complete)
