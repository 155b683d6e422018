-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
WITH v AS (
    SELECT data_dmn AS v, 1 AS r, 0 AS o FROM rule_metadata WHERE data_dmn IS NOT NULL
    UNION ALL SELECT domain, 0, 1 FROM data_owners WHERE domain IS NOT NULL
)
SELECT upper(regexp_replace(v, '^\s+|\s+$', '', 'g')) AS canonical, list_sort(list_distinct(list(v))) AS spellings,
       CAST(sum(r) AS BIGINT) AS rule_rows, CAST(sum(o) AS BIGINT) AS owner_rows
FROM v GROUP BY 1 HAVING count(DISTINCT v) >= 2
