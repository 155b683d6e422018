-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
SELECT r.rule_id, r.rule_run_dt, r.col_tot_cnt AS total_count, r.col_invld_cnt AS invalid_count,
       m.src_tbl AS table_name, m.src_col AS column_name, upper(m.data_dmn) AS domain
FROM rule_results r LEFT JOIN rule_metadata m ON r.rule_id = m.rule_id
WHERE CAST(r.rule_run_dt AS DATE) = DATE '2026-06-11' AND r.col_invld_pct = 100 AND r.col_tot_cnt <> 0
