-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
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
fpd AS (SELECT domain, count(*) AS row_count FROM dig GROUP BY domain)
SELECT f.domain, f.row_count,
       coalesce((SELECT list_sort(list_distinct(list(o.domain))) FROM data_owners o
                 WHERE o.domain IS NOT NULL AND o.domain <> f.domain AND upper(regexp_replace(o.domain, '^\s+|\s+$', '', 'g')) = f.domain), []::VARCHAR[])
           AS owner_spellings
FROM fpd f LEFT JOIN rec r ON r.domain = f.domain
WHERE r.recipients IS NULL OR len(r.recipients) = 0
