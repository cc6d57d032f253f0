-- People whose greatest term is an active regular term.
SELECT l.person_id, l.t AS term_code
FROM (SELECT person_id, max(term_code) AS t FROM learner_history GROUP BY person_id) l
WHERE l.t IN (SELECT term_code FROM terms
              WHERE substr(term_code, 5, 2) IN ('10', '20', '30', '40')
                AND end_ts > TIMESTAMP '2026-01-20 00:00:00')
