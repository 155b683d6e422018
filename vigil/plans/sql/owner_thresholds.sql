-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
WITH ot0 AS (
    SELECT domain, table_name, list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(tech_owner_email, ''), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''))) AS recipients,
           regexp_replace(replace(table_threshold, '''', ''), '^\s+|\s+$', '', 'g') AS t
    FROM data_owners
),
ot AS (
    SELECT domain, table_name, recipients,
           CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS threshold
    FROM ot0
)
SELECT domain, table_name, recipients, threshold, threshold IS NOT NULL AND len(recipients) > 0 AS usable FROM ot
