-- People whom only one of the two cohort definitions names.
SELECT person_id, min(side) AS side
FROM (SELECT person_id, 'history_only' AS side FROM {eligible_cohort}
      UNION ALL SELECT person_id, 'application_only' FROM {applicant_cohort})
GROUP BY person_id HAVING count(*) = 1
