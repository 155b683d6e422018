-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
SELECT rule_id, CAST(rule_run_dt AS DATE) AS day, count(*) AS runs,
       count(DISTINCT (rule_id, rule_run_dt, col_tot_cnt, col_invld_cnt, col_invld_pct)) AS distinct_runs,
       min(CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END) AS min_pct, max(CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END) AS max_pct
FROM rule_results WHERE rule_run_dt IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
