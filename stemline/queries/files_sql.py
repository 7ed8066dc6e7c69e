"""DuckDB SQL for the queries on each commit's effective archive."""

from stemline.queries.archives_sql import WITH_SOURCES

COMMIT_ARCHIVES = f"""{WITH_SOURCES}
SELECT run, commit_seq, reference, archive, is_own, from_seq FROM sourced
"""

NEAREST_ARCHIVED_ANCESTOR = f"""{WITH_SOURCES},
climbs (run, commit_seq, at_seq, distance) AS (
    SELECT run, commit_seq, commit_seq, 0 FROM sourced
    UNION ALL
    SELECT c.run, c.commit_seq, s.parent_seq, distance + 1
    FROM climbs c JOIN sourced s ON s.run = c.run AND s.commit_seq = at_seq
    WHERE NOT s.is_own
),
found AS (
    SELECT c.*, s.archive AS ancestor_archive
    FROM climbs c JOIN sourced s ON s.run = c.run AND s.commit_seq = at_seq
    WHERE s.is_own
)
SELECT run, commit_seq, at_seq AS ancestor_seq, ancestor_archive, distance,
       ancestor_archive IS DISTINCT FROM archive AS differs
FROM sourced LEFT JOIN found USING (run, commit_seq)
"""
