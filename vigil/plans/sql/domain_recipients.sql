-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
WITH rec AS (
    SELECT domain, list_sort(list_distinct(flatten(list(list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(tech_owner_email, ''), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''))))))) AS recipients
    FROM data_owners WHERE domain IS NOT NULL GROUP BY domain
)
SELECT domain, recipients FROM rec
