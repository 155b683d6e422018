-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
-- Periods for as_of 2026-06-12 (a Friday): week 2026-05-31..2026-06-06 (Sunday to Saturday),
-- month 2026-05-01..2026-05-31, quarter from 2026-03-01, half-year from 2025-12-01,
-- volume quarter from 2026-03-13 (the day after as_of - 3 months).
WITH hist AS (
    SELECT rule_id, CAST(rule_run_dt AS DATE) AS d, CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END AS pct FROM rule_results WHERE rule_id IS NOT NULL
),
base AS (
    SELECT rule_id,
           avg(CASE WHEN d BETWEEN DATE '2026-05-31' AND DATE '2026-06-06' THEN pct END) AS week_avg,
           avg(CASE WHEN d BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' THEN pct END) AS month_avg,
           avg(CASE WHEN d BETWEEN DATE '2026-03-01' AND DATE '2026-05-31' THEN pct END) AS quarter_avg,
           avg(CASE WHEN d BETWEEN DATE '2025-12-01' AND DATE '2026-05-31' THEN pct END) AS biannual_avg
    FROM hist GROUP BY rule_id
),
td AS (SELECT DISTINCT rule_id, db_name, src_tbl AS table_name, data_dmn AS domain FROM rule_metadata),
cur AS (
    SELECT rule_id, CAST(rule_run_dt AS DATE) AS run_date, CASE WHEN isnan(col_invld_pct) THEN NULL ELSE col_invld_pct END AS invalid_percent, col_tot_cnt AS total_count
    FROM rule_results WHERE CAST(rule_run_dt AS DATE) = DATE '2026-06-11'
),
cmp0 AS (
    SELECT c.rule_id, td.db_name, td.table_name, td.domain, c.run_date, c.invalid_percent, c.total_count,
           b.week_avg, b.month_avg, b.quarter_avg, b.biannual_avg,
           c.invalid_percent - coalesce(b.week_avg, 0) AS weekly_diff,
           c.invalid_percent - coalesce(b.month_avg, 0) AS monthly_diff,
           c.invalid_percent - coalesce(b.quarter_avg, 0) AS quarterly_diff,
           c.invalid_percent - coalesce(b.biannual_avg, 0) AS biannual_diff
    FROM cur c LEFT JOIN td ON c.rule_id = td.rule_id LEFT JOIN base b ON c.rule_id = b.rule_id
),
cmp AS (
    SELECT *, coalesce(abs(weekly_diff) > 50 OR abs(monthly_diff) > 50 OR abs(quarterly_diff) > 50
                       OR abs(biannual_diff) > 50, false) AS spiking
    FROM cmp0
)
SELECT db_name, table_name, domain, max(run_date) AS run_date, sum(invalid_percent) AS invalid_percent,
       CAST(sum(total_count) AS BIGINT) AS total_count, sum(week_avg) AS week_avg, sum(month_avg) AS month_avg,
       sum(quarter_avg) AS quarter_avg, sum(biannual_avg) AS biannual_avg, sum(weekly_diff) AS weekly_diff,
       sum(monthly_diff) AS monthly_diff, sum(quarterly_diff) AS quarterly_diff, sum(biannual_diff) AS biannual_diff
FROM cmp GROUP BY db_name, table_name, domain
