-- Reference result for every report day of the job's default range.
WITH days AS (
    SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2025-01-02', DATE '2026-06-12' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
),
per AS (
    SELECT as_of, as_of - CAST(dayofweek(as_of) AS INTEGER) - 7 AS week_start, as_of - CAST(dayofweek(as_of) AS INTEGER) - 1 AS week_end,
           CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE) AS month_start,
           CAST(date_trunc('month', as_of) - INTERVAL 3 MONTH AS DATE) AS quarter_start,
           CAST(date_trunc('month', as_of) - INTERVAL 6 MONTH AS DATE) AS biannual_start,
           CAST(as_of - INTERVAL 3 MONTH AS DATE) + 1 AS volume_quarter_start,
           CAST(date_trunc('month', as_of) AS DATE) - 1 AS months_end
    FROM days
),
ran AS (SELECT DISTINCT CAST(rule_run_dt AS DATE) AS d FROM rule_results WHERE rule_run_dt IS NOT NULL)
SELECT per.*,
       (SELECT count(*) FROM ran WHERE d BETWEEN week_start AND week_end) AS week_days,
       (SELECT count(*) FROM ran WHERE d BETWEEN month_start AND months_end) AS month_days,
       (SELECT count(*) FROM ran WHERE d BETWEEN quarter_start AND months_end) AS quarter_days,
       (SELECT count(*) FROM ran WHERE d BETWEEN biannual_start AND months_end) AS biannual_days,
       (SELECT count(*) FROM ran WHERE d BETWEEN volume_quarter_start AND months_end) AS volume_quarter_days
FROM per
