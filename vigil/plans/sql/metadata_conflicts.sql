-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
SELECT rule_id, count(*) AS rows,
       count(DISTINCT (rule_id, db_name, src_tbl, src_col, dq_pillar, meas_rule_desc, data_dmn, is_active_flg)) AS distinct_rows,
       list_sort(list_distinct(list(data_dmn))) AS domains, list_sort(list_distinct(list(is_active_flg))) AS flags
FROM rule_metadata GROUP BY rule_id HAVING count(*) >= 2
