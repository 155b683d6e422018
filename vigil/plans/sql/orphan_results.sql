-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
SELECT rule_id, count(*) AS rows, min(CAST(rule_run_dt AS DATE)) AS first_day, max(CAST(rule_run_dt AS DATE)) AS last_day
FROM rule_results WHERE rule_id IS NOT NULL AND rule_id NOT IN (SELECT rule_id FROM rule_metadata)
GROUP BY rule_id
