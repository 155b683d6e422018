-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
WITH act AS (SELECT DISTINCT rule_id FROM rule_metadata WHERE is_active_flg = 'Y'),
last AS (SELECT rule_id, max(CAST(rule_run_dt AS DATE)) AS last_run_day FROM rule_results
         WHERE rule_run_dt < TIMESTAMP '2026-06-12 00:00:00' GROUP BY rule_id)
SELECT a.rule_id, l.last_run_day, CAST(DATE '2026-06-11' - l.last_run_day AS INTEGER) AS days_silent
FROM act a LEFT JOIN last l ON l.rule_id = a.rule_id
WHERE a.rule_id NOT IN (SELECT rule_id FROM rule_results
                        WHERE CAST(rule_run_dt AS DATE) = DATE '2026-06-11' AND rule_id IS NOT NULL)
