-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
WITH p AS (SELECT DISTINCT rule_id, upper(data_dmn) AS domain FROM rule_metadata WHERE data_dmn IS NOT NULL),
r AS (SELECT rr.*, p.domain FROM rule_results rr JOIN p ON p.rule_id = rr.rule_id WHERE rr.rule_run_dt IS NOT NULL)
SELECT domain, CAST(rule_run_dt AS DATE) AS day, count(*) AS runs, count(DISTINCT rule_id) AS rules,
       count(*) FILTER (WHERE CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END = 0) AS clean_runs,
       count(*) FILTER (WHERE CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END > 0 AND CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END < 100 AND col_tot_cnt <> 0) AS partial_runs,
       count(*) FILTER (WHERE CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END = 100 AND col_tot_cnt <> 0) AS failed_runs,
       CAST(sum(col_tot_cnt) AS BIGINT) AS checked_rows, CAST(sum(col_invld_cnt) AS BIGINT) AS invalid_rows
FROM r GROUP BY 1, 2
