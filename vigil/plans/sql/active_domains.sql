-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
WITH ad AS (
    SELECT DISTINCT upper(data_dmn) AS domain FROM rule_metadata WHERE is_active_flg = 'Y' AND data_dmn IS NOT NULL
)
SELECT domain FROM ad
