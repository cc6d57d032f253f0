-- The sweep on the appointments as they stand after the whole log.
WITH appointments AS {apply_result_updates}
SELECT * FROM {releasable_holds}
