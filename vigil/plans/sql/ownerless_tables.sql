-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
WITH act AS (SELECT * FROM rule_metadata WHERE is_active_flg = 'Y' AND src_tbl IS NOT NULL)
SELECT 'table' AS kind, src_tbl AS name, count(DISTINCT rule_id) AS active_rules FROM act
WHERE src_tbl NOT IN (SELECT table_name FROM data_owners WHERE table_name IS NOT NULL) GROUP BY src_tbl
UNION ALL
SELECT 'domain', upper(data_dmn), count(DISTINCT rule_id) FROM act
WHERE data_dmn IS NOT NULL AND upper(data_dmn) NOT IN (SELECT domain FROM data_owners WHERE domain IS NOT NULL)
GROUP BY upper(data_dmn)
