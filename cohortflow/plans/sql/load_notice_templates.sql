-- Templates with CR LF made LF and stage/campus parsed from well-formed ids.
SELECT id, label, replace(text, chr(13) || chr(10), chr(10)) AS text, subject,
       CASE WHEN regexp_full_match(id, 'seminar_notice_(\d+)_camp_(\d+)')
            THEN TRY_CAST(regexp_extract(id, 'seminar_notice_(\d+)_camp_(\d+)', 1) AS INTEGER) END AS stage,
       CASE WHEN regexp_full_match(id, 'seminar_notice_(\d+)_camp_(\d+)')
            THEN TRY_CAST(regexp_extract(id, 'seminar_notice_(\d+)_camp_(\d+)', 2) AS INTEGER) END AS campus
FROM templates
