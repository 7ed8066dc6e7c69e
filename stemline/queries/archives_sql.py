"""DuckDB SQL equivalents of the archive path queries, excluding those that unpack archives."""

from stemline.queries.history_sql import WITH_COMMITS

WITH_SOURCES = f"""{WITH_COMMITS},
archives AS (
    SELECT path, octet_length(content) AS size_bytes FROM archive_files
    WHERE contains(lower(path), '.zip')
),
candidates AS MATERIALIZED (
    SELECT reference, path
    FROM (SELECT DISTINCT reference FROM lines) JOIN archives ON contains(path, reference)
),
matches AS (
    SELECT reference, min(path) AS archive, count(path) AS n_candidates
    FROM (SELECT DISTINCT reference FROM registry WHERE reference IS NOT NULL)
    LEFT JOIN candidates USING (reference)
    GROUP BY reference
),
sourced AS MATERIALIZED (
    SELECT run, commit_seq, parent_seq, reference,
           last_value(m.archive IGNORE NULLS) OVER so_far AS archive,
           m.archive IS NOT NULL AS is_own,
           max(commit_seq) FILTER (m.archive IS NOT NULL) OVER so_far AS from_seq
    FROM versions JOIN matches m USING (reference)
    WINDOW so_far AS (PARTITION BY run ORDER BY commit_seq)
)"""

ARCHIVE_MATCH = f"""{WITH_SOURCES}
SELECT reference, archive, n_candidates FROM matches
"""

SUSPECT_ARCHIVE_MATCHES = f"""{WITH_SOURCES},
owned AS (
    SELECT *,
           first_value(reference)
               OVER (PARTITION BY path ORDER BY length(reference) DESC, reference DESC) AS holder,
           holder != reference AND contains(holder, reference) AS is_suspect
    FROM candidates
)
SELECT reference, min(path) AS archive, arg_min(holder, path) AS likely_owner,
       min(path) FILTER (NOT is_suspect) AS better_archive
FROM owned SEMI JOIN registry USING (reference)
GROUP BY reference HAVING arg_min(is_suspect, path)
"""

UNUSED_ARCHIVES = f"""{WITH_SOURCES}
SELECT path,
       CASE
           WHEN path IN (SELECT path FROM candidates SEMI JOIN versions USING (reference))
               THEN 'shadowed'
           WHEN path IN (SELECT path FROM candidates SEMI JOIN registry USING (reference))
               THEN 'not_committed'
           WHEN path IN (SELECT path FROM candidates) THEN 'other_target'
           ELSE 'unknown'
       END AS reason,
       size_bytes
FROM archives ANTI JOIN sourced ON archive = path
"""
