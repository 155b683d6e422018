-- Reference result: connected components of owner addresses and table names.
-- Node names carry a prefix so addresses ('0') sort before tables ('1').
WITH RECURSIVE rows0 AS (
    SELECT row_number() OVER () AS rid,
           list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(tech_owner_email, ''), ','),
                     lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''))) AS recipients,
           table_name
    FROM data_owners
),
row_nodes AS (
    SELECT rid, '0' || unnest(recipients) AS node FROM rows0
    UNION ALL
    SELECT rid, '1' || table_name FROM rows0 WHERE table_name IS NOT NULL
),
hubs AS (SELECT rid, min(node) AS hub FROM row_nodes GROUP BY rid),
edges AS (
    SELECT DISTINCT n.node AS src, h.hub AS dst FROM row_nodes n JOIN hubs h ON h.rid = n.rid
    UNION
    SELECT DISTINCT h.hub, n.node FROM row_nodes n JOIN hubs h ON h.rid = n.rid
),
nodes AS (SELECT DISTINCT node FROM row_nodes),
reach(start, node) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.start, e.dst FROM reach r JOIN edges e ON e.src = r.node
),
labels AS (SELECT start AS node, min(node) AS label FROM reach GROUP BY start),
sizes AS (
    SELECT label, count(*) FILTER (WHERE node LIKE '0%') AS group_size, count(*) FILTER (WHERE node LIKE '1%') AS tables
    FROM labels GROUP BY label
)
SELECT substring(l.node, 2) AS address, substring(l.label, 2) AS group_id, s.group_size, s.tables
FROM labels l JOIN sizes s ON s.label = l.label
WHERE l.node LIKE '0%'
