-- How many rows seeding appends and how many holds the sweep releases and keeps.
SELECT 'seed_required_seminars' AS job, 'appended' AS action, count(*) AS row_count FROM {missing_requirements}
UNION ALL SELECT 'release_seminar_holds', 'released', count(*) FROM {release_seminar_holds} WHERE released
UNION ALL SELECT 'release_seminar_holds', 'retained', count(*) FROM {release_seminar_holds} WHERE NOT released
