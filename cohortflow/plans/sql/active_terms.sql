-- Regular terms (suffix 10/20/30/40) ending strictly after the run time.
SELECT term_code, end_ts
FROM terms
WHERE substr(term_code, 5, 2) IN ('10', '20', '30', '40')
  AND end_ts > TIMESTAMP '2026-01-20 00:00:00'
