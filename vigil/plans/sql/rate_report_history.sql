-- Reference result for every report day of the job's default range; periods move with each day.
WITH days AS (
    SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2025-07-01', DATE '2026-06-12' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
),
per AS (
    SELECT as_of, as_of - CAST(dayofweek(as_of) AS INTEGER) - 7 AS ws, as_of - CAST(dayofweek(as_of) AS INTEGER) - 1 AS we,
           CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE) AS ms,
           CAST(date_trunc('month', as_of) - INTERVAL 3 MONTH AS DATE) AS qs,
           CAST(date_trunc('month', as_of) - INTERVAL 6 MONTH AS DATE) AS bs,
           CAST(date_trunc('month', as_of) AS DATE) - 1 AS me,
           CAST(as_of - INTERVAL 3 MONTH AS DATE) + 1 AS vq
    FROM days
),
rr AS (
    SELECT rule_id, CAST(rule_run_dt AS DATE) AS d, CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END AS pct, col_tot_cnt FROM rule_results WHERE rule_run_dt IS NOT NULL
),
hcur AS (
    SELECT p.*, r.rule_id, r.d AS run_date, r.pct AS invalid_percent, r.col_tot_cnt AS total_count
    FROM rr r JOIN per p ON r.d = p.as_of - 1
),
keys AS (SELECT DISTINCT as_of, rule_id, ws, we, ms, qs, bs, me FROM hcur WHERE rule_id IS NOT NULL),
hbase AS (
    SELECT k.as_of, k.rule_id,
           avg(CASE WHEN h.d BETWEEN k.ws AND k.we THEN h.pct END) AS week_avg,
           avg(CASE WHEN h.d BETWEEN k.ms AND k.me THEN h.pct END) AS month_avg,
           avg(CASE WHEN h.d BETWEEN k.qs AND k.me THEN h.pct END) AS quarter_avg,
           avg(CASE WHEN h.d BETWEEN k.bs AND k.me THEN h.pct END) AS biannual_avg
    FROM keys k LEFT JOIN rr h ON h.rule_id = k.rule_id AND h.d BETWEEN k.bs AND k.as_of - 1
    GROUP BY k.as_of, k.rule_id
),
td AS (SELECT DISTINCT rule_id, db_name, src_tbl AS table_name, data_dmn AS domain FROM rule_metadata),
hcmp0 AS (
    SELECT c.as_of, c.rule_id, td.db_name, td.table_name, td.domain, c.run_date, c.invalid_percent, c.total_count,
           b.week_avg, b.month_avg, b.quarter_avg, b.biannual_avg,
           c.invalid_percent - coalesce(b.week_avg, 0) AS weekly_diff,
           c.invalid_percent - coalesce(b.month_avg, 0) AS monthly_diff,
           c.invalid_percent - coalesce(b.quarter_avg, 0) AS quarterly_diff,
           c.invalid_percent - coalesce(b.biannual_avg, 0) AS biannual_diff
    FROM hcur c LEFT JOIN td ON c.rule_id = td.rule_id LEFT JOIN hbase b ON b.rule_id = c.rule_id AND b.as_of = c.as_of
),
hcmp AS (
    SELECT *, coalesce(abs(weekly_diff) > 50 OR abs(monthly_diff) > 50 OR abs(quarterly_diff) > 50
                       OR abs(biannual_diff) > 50, false) AS spiking
    FROM hcmp0
)
SELECT as_of, db_name, table_name, domain, max(run_date) AS run_date, sum(invalid_percent) AS invalid_percent,
       CAST(sum(total_count) AS BIGINT) AS total_count, sum(week_avg) AS week_avg, sum(month_avg) AS month_avg,
       sum(quarter_avg) AS quarter_avg, sum(biannual_avg) AS biannual_avg, sum(weekly_diff) AS weekly_diff,
       sum(monthly_diff) AS monthly_diff, sum(quarterly_diff) AS quarterly_diff, sum(biannual_diff) AS biannual_diff
FROM hcmp GROUP BY as_of, db_name, table_name, domain
