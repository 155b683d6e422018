-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
SELECT CAST(rule_run_dt AS DATE) AS day, count(*) AS runs, count(DISTINCT rule_id) AS rules,
       count(*) FILTER (WHERE CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END = 0) AS clean_runs,
       count(*) FILTER (WHERE CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END > 0 AND CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END < 100 AND col_tot_cnt <> 0) AS partial_runs,
       count(*) FILTER (WHERE CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END = 100 AND col_tot_cnt <> 0) AS failed_runs
FROM rule_results WHERE rule_run_dt IS NOT NULL GROUP BY 1
