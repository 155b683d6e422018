-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
SELECT rule_id, CAST(rule_run_dt AS DATE) AS day, count(*) AS runs, avg(CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END) AS mean_pct,
       min(CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END) AS min_pct, max(CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END) AS max_pct, CAST(sum(col_tot_cnt) AS BIGINT) AS total_rows,
       CAST(sum(col_invld_cnt) AS BIGINT) AS invalid_rows
FROM rule_results WHERE rule_id IS NOT NULL AND rule_run_dt IS NOT NULL GROUP BY 1, 2
