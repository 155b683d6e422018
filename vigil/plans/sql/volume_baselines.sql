-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
-- Periods for as_of 2026-06-12 (a Friday): week 2026-05-31..2026-06-06 (Sunday to Saturday),
-- month 2026-05-01..2026-05-31, quarter from 2026-03-01, half-year from 2025-12-01,
-- volume quarter from 2026-03-13 (the day after as_of - 3 months).
WITH j AS (
    SELECT r.rule_id, m.src_tbl, CAST(r.rule_run_dt AS DATE) AS d, r.col_tot_cnt
    FROM rule_results r JOIN rule_metadata m ON r.rule_id = m.rule_id WHERE m.is_active_flg = 'Y'
),
vh AS (SELECT * FROM j WHERE d >= DATE '2026-03-13'),
vc AS (SELECT * FROM j WHERE d = DATE '2026-06-11'),
vb AS (
    -- every history run paired with every current run of the same rule
    SELECT h.src_tbl AS table_name, max(c.col_tot_cnt) AS today_total_count,
           avg(CASE WHEN h.d BETWEEN DATE '2026-05-31' AND DATE '2026-06-06' THEN h.col_tot_cnt END) AS last_week_avg,
           avg(CASE WHEN h.d BETWEEN DATE '2026-03-13' AND DATE '2026-05-31' THEN h.col_tot_cnt END) AS last_3_months_avg
    FROM vh h JOIN vc c ON h.rule_id = c.rule_id GROUP BY h.src_tbl
)
SELECT * FROM vb
