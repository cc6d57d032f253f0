-- Rendered notices: <<2>> becomes the open seminar list, then <<1>> the name.
WITH codes(c) AS (VALUES ('001'), ('002'), ('003'), ('004')),
ppl AS (SELECT DISTINCT person_id FROM appointments WHERE req_code IN ('001', '002', '003', '004')),
open AS (SELECT p.person_id, list_sort(list(codes.c)) AS open_codes FROM ppl p, codes
         WHERE NOT EXISTS (SELECT 1 FROM appointments a
                           WHERE a.person_id = p.person_id AND a.req_code = codes.c AND a.result_code = 'ATT')
         GROUP BY p.person_id),
stage AS (SELECT max(s) AS stage FROM (VALUES (1, TIMESTAMP '2025-10-06'), (2, TIMESTAMP '2025-11-03'),
                                             (3, TIMESTAMP '2025-12-01'), (4, TIMESTAMP '2026-01-12')) AS cal(s, start_ts)
          WHERE start_ts <= TIMESTAMP '2026-01-20 00:00:00'),
sel AS (SELECT o.person_id, st.stage, pe.campus, pe.name, o.open_codes,
               'seminar_notice_' || st.stage || '_camp_' || pe.campus AS want
        FROM open o CROSS JOIN stage st LEFT JOIN people pe ON pe.person_id = o.person_id
        WHERE st.stage IS NOT NULL)
SELECT s.person_id, s.stage, t.id AS template_id, t.subject,
       replace(replace(replace(t.text, chr(13) || chr(10), chr(10)), '<<2>>',
                       array_to_string(list_transform(s.open_codes, lambda c: 'Seminar ' || CAST(CAST(c AS INTEGER) AS VARCHAR) || chr(10)), '')),
               '<<1>>', coalesce(s.name, '')) AS body,
       s.open_codes
FROM sel s LEFT JOIN templates t ON t.id = s.want
