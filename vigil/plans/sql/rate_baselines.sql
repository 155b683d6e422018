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
)
SELECT * FROM base
