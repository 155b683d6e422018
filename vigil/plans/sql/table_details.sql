-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
WITH td AS (SELECT DISTINCT rule_id, db_name, src_tbl AS table_name, data_dmn AS domain FROM rule_metadata)
SELECT * FROM td
