-- One cycle, step on step: seed, apply the log, sweep, place holds; the final holds.
WITH seeded AS (SELECT * FROM appointments UNION ALL SELECT * FROM {seed_required_seminars}),
updated AS (WITH appointments AS (SELECT * FROM seeded) SELECT * FROM {apply_result_updates}),
swept AS (WITH appointments AS (SELECT * FROM updated) SELECT * FROM {release_seminar_holds}),
placed AS (
  WITH appointments AS (SELECT * FROM updated), holds AS (SELECT * FROM swept WHERE NOT released)
  SELECT * FROM {place_seminar_holds})
SELECT hold_id, person_id, hold_code, false AS is_new FROM swept WHERE NOT released
UNION ALL SELECT hold_id, person_id, hold_code, true FROM placed
