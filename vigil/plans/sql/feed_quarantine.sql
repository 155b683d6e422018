-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
WITH parsed0 AS (
    SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false) AS is_obj FROM result_feed
),
parsed1 AS (
    SELECT *,
        CASE WHEN is_obj THEN json_type(payload, '$.rule_id') END AS rid_t,
        CASE WHEN is_obj THEN json_extract_string(payload, '$.rule_id') END AS rid_s,
        CASE WHEN is_obj THEN json_type(payload, '$.rule_run_dt') END AS dt_t,
        CASE WHEN is_obj THEN json_extract_string(payload, '$.rule_run_dt') END AS dt_s,
        CASE WHEN is_obj THEN json_type(payload, '$.col_tot_cnt') END AS tot_t,
        CASE WHEN is_obj THEN json_extract_string(payload, '$.col_tot_cnt') END AS tot_s,
        CASE WHEN is_obj THEN json_type(payload, '$.col_invld_cnt') END AS inv_t,
        CASE WHEN is_obj THEN json_extract_string(payload, '$.col_invld_cnt') END AS inv_s,
        CASE WHEN is_obj THEN json_type(payload, '$.col_invld_pct') END AS pct_t,
        CASE WHEN is_obj THEN json_extract_string(payload, '$.col_invld_pct') END AS pct_s
    FROM parsed0
),
parsed2 AS (
    SELECT *,
        CASE WHEN rid_t IN ('BIGINT', 'UBIGINT') OR (rid_t = 'VARCHAR' AND regexp_full_match(rid_s, '-?[0-9]+'))
             THEN TRY_CAST(rid_s AS BIGINT) END AS p_rule_id,
        CASE WHEN dt_t = 'VARCHAR' THEN coalesce(
            CASE WHEN regexp_full_match(dt_s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(dt_s, '%Y-%m-%d %H:%M:%S') END,
            CASE WHEN regexp_full_match(dt_s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(dt_s, '%Y-%m-%dT%H:%M:%SZ') END,
            CASE WHEN regexp_full_match(dt_s, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(dt_s, '%m/%d/%Y %H:%M') END) END AS p_dt,
        CASE WHEN tot_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(tot_s AS BIGINT)
             WHEN tot_t = 'VARCHAR' AND regexp_full_match(tot_s, '[0-9]+|[0-9]{1,3}(,[0-9]{3})+') THEN TRY_CAST(replace(tot_s, ',', '') AS BIGINT) END AS p_tot,
        CASE WHEN inv_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(inv_s AS BIGINT)
             WHEN inv_t = 'VARCHAR' AND regexp_full_match(inv_s, '[0-9]+|[0-9]{1,3}(,[0-9]{3})+') THEN TRY_CAST(replace(inv_s, ',', '') AS BIGINT) END AS p_inv,
        CASE WHEN pct_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(pct_s AS DOUBLE)
             WHEN pct_t = 'VARCHAR' AND regexp_full_match(pct_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(pct_s AS DOUBLE) END AS p_pct
    FROM parsed1
),
feed AS (
    SELECT msg_id, runner, received_at, payload, p_rule_id AS rule_id, p_dt AS rule_run_dt, p_tot AS col_tot_cnt,
           p_inv AS col_invld_cnt, p_pct AS col_invld_pct,
        CASE WHEN NOT is_obj THEN 'not_json'
             WHEN p_rule_id IS NULL THEN 'bad_rule_id'
             WHEN NOT (dt_t IS NULL OR dt_t = 'NULL' OR p_dt IS NOT NULL) THEN 'bad_run_time'
             WHEN NOT (tot_t IS NULL OR tot_t = 'NULL' OR p_tot IS NOT NULL) OR NOT (inv_t IS NULL OR inv_t = 'NULL' OR p_inv IS NOT NULL) THEN 'bad_count'
             WHEN NOT (pct_t IS NULL OR pct_t = 'NULL' OR (pct_t = 'VARCHAR' AND pct_s IN ('NA', 'NaN')) OR p_pct IS NOT NULL) THEN 'bad_percent'
        END AS reason
    FROM parsed2
)
SELECT msg_id, runner, received_at, payload, reason FROM feed WHERE reason IS NOT NULL
