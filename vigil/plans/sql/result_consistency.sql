-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
SELECT * FROM (
    SELECT *, list_filter([
        CASE WHEN rule_run_dt IS NULL THEN 'null_run_time' END,
        CASE WHEN col_tot_cnt IS NULL THEN 'null_total' END,
        CASE WHEN col_invld_cnt IS NULL THEN 'null_invalid' END,
        CASE WHEN col_invld_pct IS NULL THEN 'null_percent' END,
        CASE WHEN isnan(col_invld_pct) THEN 'nan_percent' END,
        CASE WHEN col_tot_cnt < 0 OR col_invld_cnt < 0 THEN 'negative_count' END,
        CASE WHEN col_invld_cnt > col_tot_cnt THEN 'invalid_above_total' END,
        CASE WHEN NOT isnan(col_invld_pct) AND (col_invld_pct < 0 OR col_invld_pct > 100) THEN 'percent_out_of_range' END,
        CASE WHEN NOT isnan(col_invld_pct) AND col_tot_cnt > 0 AND col_invld_cnt IS NOT NULL
                  AND abs(col_invld_pct - 100.0 * col_invld_cnt / col_tot_cnt) > 0.01 THEN 'percent_mismatch' END
    ], lambda x: x IS NOT NULL) AS problems
    FROM rule_results
) WHERE len(problems) > 0
