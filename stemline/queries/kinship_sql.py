"""DuckDB SQL for the version link queries. Traversals follow one edge per iteration."""

from stemline.queries.registry_sql import WITH_REGISTRY

WITH_WALKS = f"""{WITH_REGISTRY},
links AS MATERIALIZED (
    SELECT r.*,
           (SELECT arg_min(p.id, p.pos) FROM registry p
            WHERE p.reference IS NOT DISTINCT FROM r.based_on AND p.id != r.id) AS parent_id,
           NOT EXISTS (SELECT 1 FROM registry c
                       WHERE c.based_on IS NOT DISTINCT FROM r.reference AND c.pos < r.pos)
               AS is_tip
    FROM registry r
),
steps (id, path, next_id) AS (
    SELECT id, [id], parent_id FROM links
    UNION ALL
    SELECT s.id, list_append(s.path, l.id), l.parent_id
    FROM steps s JOIN links l ON l.id = s.next_id
    WHERE NOT list_contains(s.path, l.id)
),
walks AS MATERIALIZED (
    SELECT id, path, next_id AS entry_id FROM steps
    WHERE next_id IS NULL OR list_contains(path, next_id)
),
reached AS (
    SELECT id, entry_id, unnest(path) AS ancestor_id, generate_subscripts(path, 1) - 1 AS distance
    FROM walks
)"""

VERSION_LINKS = f"""{WITH_WALKS}
SELECT id, pos, reference, parent_id, is_tip,
       (SELECT count(*) FROM links c WHERE c.parent_id = l.id) AS n_children
FROM links l
"""

VERSION_ROOTS = f"""{WITH_WALKS}
SELECT l.id, l.reference, root.id AS root_id, root.reference AS root_reference,
       if(entry_id IS NULL, len(path) - 1, NULL)::INTEGER AS depth
FROM links l
JOIN walks w ON w.id = l.id
LEFT JOIN links root ON root.id = if(entry_id IS NULL, path[-1], NULL)
"""

LINEAGE_CYCLES = f"""{WITH_WALKS}
SELECT w.id, l.reference, list_min(turn.path) AS cycle_id, len(turn.path)::INTEGER AS cycle_len,
       w.entry_id, (list_position(w.path, w.entry_id) - 1)::INTEGER AS distance
FROM walks w JOIN links l ON l.id = w.id JOIN walks turn ON turn.id = w.entry_id
"""

ANCESTOR_CLOSURE = f"""{WITH_WALKS}
SELECT r.id, ancestor_id, l.reference, a.reference AS ancestor_reference,
       distance::INTEGER AS distance
FROM reached r JOIN links l ON l.id = r.id JOIN links a ON a.id = ancestor_id
WHERE distance > 0
"""

DESCENDANT_COUNTS = f"""{WITH_WALKS}
SELECT a.id, a.reference,
       count(*) - 1 AS n_descendants,
       count(*) FILTER (distance > 0 AND parents.parent_id IS NULL) AS n_leaves,
       max(distance)::INTEGER AS height
FROM reached r
JOIN links a ON a.id = ancestor_id
LEFT JOIN (SELECT DISTINCT parent_id FROM links) parents ON parents.parent_id = r.id
WHERE entry_id IS NULL
GROUP BY a.id, a.reference
"""

REPAIRED_VERSION_DATES = f"""{WITH_WALKS}
SELECT l.id, l.created_on, max(a.created_on) AS repaired_on,
       CASE
           WHEN repaired_on IS NULL THEN 'undated'
           WHEN l.created_on IS NULL THEN 'inherited'
           WHEN repaired_on > l.created_on THEN 'raised'
           ELSE 'kept'
       END AS verdict
FROM reached r JOIN links l ON l.id = r.id JOIN links a ON a.id = ancestor_id
WHERE entry_id IS NULL
GROUP BY l.id, l.created_on
"""
