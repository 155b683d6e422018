-- Reference result for every report day of the job's default range; periods move with each day.
WITH days AS (
    SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2025-04-01', DATE '2026-06-12' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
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
j AS (
    SELECT r.rule_id, m.src_tbl, CAST(r.rule_run_dt AS DATE) AS d, r.col_tot_cnt
    FROM rule_results r JOIN rule_metadata m ON r.rule_id = m.rule_id WHERE m.is_active_flg = 'Y' AND r.rule_run_dt IS NOT NULL
),
vc AS (SELECT p.*, j.rule_id, j.col_tot_cnt FROM j JOIN per p ON j.d = p.as_of - 1),
vb AS (
    -- every history run (from the volume quarter start on) paired with every current run of the same rule;
    -- history after yesterday only adds pairs outside both averaging periods
    SELECT c.as_of, h.src_tbl AS table_name, max(c.col_tot_cnt) AS today_total_count,
           avg(CASE WHEN h.d BETWEEN c.ws AND c.we THEN h.col_tot_cnt END) AS last_week_avg,
           avg(CASE WHEN h.d BETWEEN c.vq AND c.me THEN h.col_tot_cnt END) AS last_3_months_avg
    FROM vc c JOIN j h ON h.rule_id = c.rule_id AND h.d BETWEEN c.vq AND c.as_of - 1
    GROUP BY c.as_of, h.src_tbl
),
vraw AS (
    SELECT *, today_total_count - coalesce(last_week_avg, 0) AS wd, today_total_count - coalesce(last_3_months_avg, 0) AS qd
    FROM vb
)
SELECT as_of, table_name, today_total_count, (CAST(round(CAST(CAST(last_week_avg AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) + 0.0) AS last_week_avg, (CAST(round(CAST(CAST(wd AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) + 0.0) AS week_diff,
       (CAST(round(CAST(CAST(last_3_months_avg AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) + 0.0) AS last_3_months_avg, (CAST(round(CAST(CAST(qd AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) + 0.0) AS quarter_diff
FROM vraw
