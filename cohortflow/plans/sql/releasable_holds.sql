-- Seminar holds of complete people.
SELECT h.hold_id, h.person_id FROM holds h JOIN {completed_all_seminars} c ON c.person_id = h.person_id WHERE h.hold_code = '99'
