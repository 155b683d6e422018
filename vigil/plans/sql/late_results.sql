-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
SELECT CAST(rule_run_dt AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE loaded_at >= CAST(CAST(rule_run_dt AS DATE) + 1 AS TIMESTAMP)) AS late_runs,
       count(*) FILTER (WHERE loaded_at >= CAST(CAST(rule_run_dt AS DATE) + 1 AS TIMESTAMP)
                          AND NOT isnan(col_invld_pct) AND col_invld_pct > 0 AND col_invld_pct < 100 AND col_tot_cnt <> 0) AS late_partial,
       max(epoch_us(loaded_at) - epoch_us(rule_run_dt)) / 3600000000.0 AS max_delay_hours
FROM rule_results WHERE rule_run_dt IS NOT NULL GROUP BY 1
