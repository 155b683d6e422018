-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
SELECT rule_id, CAST(rule_run_dt AS DATE) AS day, count(*) AS runs, sum(CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END) AS pct_sum,
       count(CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END) AS pct_n, CAST(sum(col_tot_cnt) AS BIGINT) AS tot_sum, count(col_tot_cnt) AS tot_n
FROM rule_results WHERE rule_id IS NOT NULL AND rule_run_dt IS NOT NULL GROUP BY 1, 2
