-- All holds, marked if the sweep releases them.
SELECT h.hold_id, h.person_id, h.hold_code, r.hold_id IS NOT NULL AS released
FROM holds h LEFT JOIN {releasable_holds} r ON r.hold_id = h.hold_id
