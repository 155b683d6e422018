-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
-- Periods for as_of 2026-06-12 (a Friday): week 2026-05-31..2026-06-06 (Sunday to Saturday),
-- month 2026-05-01..2026-05-31, quarter from 2026-03-01, half-year from 2025-12-01,
-- volume quarter from 2026-03-13 (the day after as_of - 3 months).
WITH pf AS (
    SELECT rule_id, rule_run_dt, col_tot_cnt, col_invld_cnt, col_invld_pct
    FROM rule_results
    WHERE CAST(rule_run_dt AS DATE) = DATE '2026-06-11'
      AND NOT isnan(col_invld_pct) AND col_invld_pct > 0 AND col_invld_pct < 100 AND col_tot_cnt <> 0
),
ad AS (
    SELECT DISTINCT upper(data_dmn) AS domain FROM rule_metadata WHERE is_active_flg = 'Y' AND data_dmn IS NOT NULL
),
dig AS (
    SELECT upper(m.data_dmn) AS domain, pf.rule_id, pf.rule_run_dt, m.src_tbl AS table_name, m.src_col AS column_name,
           m.dq_pillar, m.meas_rule_desc AS rule_description, pf.col_tot_cnt AS total_count,
           pf.col_invld_cnt AS invalid_count, pf.col_invld_pct AS invalid_percent
    FROM pf JOIN rule_metadata m ON pf.rule_id = m.rule_id
    WHERE upper(m.data_dmn) IN (SELECT domain FROM ad)
),
rec AS (
    SELECT domain, list_sort(list_distinct(flatten(list(list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(tech_owner_email, ''), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''))))))) AS recipients
    FROM data_owners WHERE domain IS NOT NULL GROUP BY domain
),
hist AS (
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
),
j AS (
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
),
vraw AS (
    SELECT *, today_total_count - coalesce(last_week_avg, 0) AS wd, today_total_count - coalesce(last_3_months_avg, 0) AS qd
    FROM vb
),
vr AS (
    SELECT table_name, today_total_count, (CAST(round(CAST(CAST(last_week_avg AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) + 0.0) AS last_week_avg, (CAST(round(CAST(CAST(wd AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) + 0.0) AS week_diff,
           (CAST(round(CAST(CAST(last_3_months_avg AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) + 0.0) AS last_3_months_avg, (CAST(round(CAST(CAST(qd AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) + 0.0) AS quarter_diff, wd, qd
    FROM vraw
),
ot0 AS (
    SELECT domain, table_name, list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(tech_owner_email, ''), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''))) AS recipients,
           regexp_replace(replace(table_threshold, '''', ''), '^\s+|\s+$', '', 'g') AS t
    FROM data_owners
),
ot AS (
    SELECT domain, table_name, recipients,
           CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS threshold
    FROM ot0
),
vrec AS (
    SELECT v.table_name, list_sort(list_distinct(flatten(list(o.recipients)))) AS recipients
    FROM vr v JOIN ot o ON o.table_name = v.table_name
    WHERE o.threshold IS NOT NULL AND len(o.recipients) > 0 AND v.week_diff > o.threshold AND v.quarter_diff > o.threshold
    GROUP BY v.table_name
),
fpd AS (SELECT domain, count(*) AS row_count FROM dig GROUP BY domain),
spk AS (SELECT db_name, table_name, domain, max(run_date) AS run_date, sum(invalid_percent) AS invalid_percent,
       CAST(sum(total_count) AS BIGINT) AS total_count, sum(week_avg) AS week_avg, sum(month_avg) AS month_avg,
       sum(quarter_avg) AS quarter_avg, sum(biannual_avg) AS biannual_avg, sum(weekly_diff) AS weekly_diff,
       sum(monthly_diff) AS monthly_diff, sum(quarterly_diff) AS quarterly_diff, sum(biannual_diff) AS biannual_diff
FROM cmp WHERE spiking GROUP BY db_name, table_name, domain),
msgs AS (
    SELECT 'digest' AS kind, f.domain AS group_key,
           '<DEV> DQ Invalid Records - ' || strftime(DATE '2026-06-12', '%d %B %Y') || ' - ' || f.domain AS subject,
           coalesce(r.recipients, []::VARCHAR[]) AS recipients, f.row_count
    FROM fpd f LEFT JOIN rec r ON r.domain = f.domain
    UNION ALL
    SELECT 'rate_spike', s.domain, '<DEV> Spike Alert - ' || s.domain || ' - ' || strftime(DATE '2026-06-12', '%d %B %Y'),
           r.recipients, count(*)
    FROM spk s JOIN rec r ON r.domain = s.domain WHERE len(r.recipients) > 0
    GROUP BY s.domain, r.recipients
    UNION ALL
    SELECT 'volume_spike', table_name, '<DEV> Spike Alert - ' || table_name || ' - ' || strftime(DATE '2026-06-12', '%d %B %Y'),
           recipients, 1
    FROM vrec
)
SELECT kind, group_key, unnest(recipients) AS recipient, subject, array_to_string(recipients, ', ') AS to_line
FROM msgs
