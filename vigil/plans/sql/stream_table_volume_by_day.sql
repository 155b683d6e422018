-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
WITH p AS (SELECT DISTINCT rule_id, src_tbl FROM rule_metadata)
SELECT p.src_tbl AS table_name, CAST(r.rule_run_dt AS DATE) AS day, count(*) AS runs, count(DISTINCT r.rule_id) AS rules,
       max(r.col_tot_cnt) AS max_total, min(r.col_tot_cnt) AS min_total, count(*) FILTER (WHERE r.col_tot_cnt = 0) AS empty_runs
FROM rule_results r JOIN p ON p.rule_id = r.rule_id WHERE r.rule_run_dt IS NOT NULL GROUP BY 1, 2
