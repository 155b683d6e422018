-- Reference result: every run is joined to the distinct groups its rule's catalogue rows name.
WITH r AS (
    SELECT rule_id, CAST(date_trunc('month', rule_run_dt) AS DATE) AS month, col_tot_cnt, col_invld_cnt
    FROM rule_results WHERE rule_run_dt IS NOT NULL AND col_tot_cnt IS NOT NULL AND col_invld_cnt IS NOT NULL
),
g AS (
    SELECT 'pillar' AS level, rule_id, upper(data_dmn) AS domain, upper(dq_pillar) AS pillar FROM rule_metadata
    UNION SELECT 'domain', rule_id, upper(data_dmn), NULL FROM rule_metadata
    UNION SELECT 'all', rule_id, NULL, NULL FROM rule_metadata
)
SELECT level, month, domain, pillar, count(*) AS runs, count(DISTINCT rule_id) AS rules, CAST(sum(col_tot_cnt) AS BIGINT) AS checked_rows,
       CAST(sum(col_invld_cnt) AS BIGINT) AS invalid_rows,
       CASE WHEN sum(col_tot_cnt) <> 0 THEN 100.0::DOUBLE * (sum(col_tot_cnt) - sum(col_invld_cnt)) / sum(col_tot_cnt) END AS valid_percent
FROM r JOIN g USING (rule_id) GROUP BY level, month, domain, pillar
