-- Reference result for the default report day 2026-06-12 (yesterday 2026-06-11).
WITH ot0 AS (
    SELECT domain, table_name, tech_owner_email, table_threshold, list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(tech_owner_email, ''), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''))) AS recipients,
           regexp_replace(replace(table_threshold, '''', ''), '^\s+|\s+$', '', 'g') AS t
    FROM data_owners
),
ot AS (
    SELECT domain, table_name, tech_owner_email, table_threshold, recipients,
           CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS threshold
    FROM ot0
)
SELECT * FROM (
    SELECT domain, table_name, tech_owner_email, table_threshold, list_filter([
        CASE WHEN domain IS NULL THEN 'null_domain' END,
        CASE WHEN domain <> upper(domain) OR domain <> regexp_replace(domain, '^\s+|\s+$', '', 'g') THEN 'domain_not_upper' END,
        CASE WHEN threshold IS NULL THEN 'bad_threshold' END,
        CASE WHEN len(recipients) = 0 THEN 'no_address' END,
        CASE WHEN tech_owner_email IS NOT NULL AND tech_owner_email <> array_to_string(recipients, ',') THEN 'untidy_addresses' END
    ], lambda x: x IS NOT NULL) AS problems
    FROM ot
) WHERE len(problems) > 0
