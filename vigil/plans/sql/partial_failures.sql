-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
WITH pf AS (
    SELECT rule_id, rule_run_dt, col_tot_cnt, col_invld_cnt, col_invld_pct
    FROM rule_results
    WHERE CAST(rule_run_dt AS DATE) = DATE '2026-06-11'
      AND NOT isnan(col_invld_pct) AND col_invld_pct > 0 AND col_invld_pct < 100 AND col_tot_cnt <> 0
)
SELECT * FROM pf
