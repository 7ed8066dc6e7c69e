"""DuckDB SQL for the commit graph queries. Substring matches are checked pairwise."""

from stemline.queries.chains_sql import WITH_CHAINS

WITH_COMMITS = rf"""{WITH_CHAINS},
visits AS MATERIALIZED (
    SELECT base_reference AS run, *,
           row_number() OVER (PARTITION BY base_reference ORDER BY chain_id, seq) AS visit,
           chain_id = min(chain_id) OVER (PARTITION BY base_reference) AS is_trunk,
           lag(reference) OVER (PARTITION BY chain_id ORDER BY seq) AS preceding_reference
    FROM members
    WHERE chain_id NOT IN (SELECT chain_id FROM members WHERE reference IS NULL)
),
made AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY run ORDER BY visit) AS commit_seq
    FROM visits v
    WHERE is_trunk OR NOT EXISTS (
        SELECT 1 FROM visits e
        WHERE e.run = v.run AND e.visit < v.visit AND contains(e.reference, v.reference)
    )
),
versions AS MATERIALIZED (
    SELECT run, commit_seq, chain_id, is_trunk, id, reference, commit_unix,
           first_value(reference) OVER own AS branch,
           coalesce(
               lag(commit_seq) OVER own,
               (SELECT min(commit_seq) FROM made e
                WHERE e.run = m.run AND e.reference = m.preceding_reference),
               (SELECT min(commit_seq) FROM made e
                WHERE e.run = m.run AND contains(e.reference, m.preceding_reference)),
               0
           ) AS parent_seq,
           author_name,
           if(is_trunk, lower_mailbox, mailbox) || '@example.com' AS author_email,
           '[' || reference || '] '
               || coalesce(comments, if(is_trunk, 'no_comment_found', 'no_comments_found'))
               AS message,
           commit_seq > min(commit_seq) OVER (PARTITION BY run, reference) AS is_repeat,
           regexp_matches(
               '/' || reference || '/',
               '[\x00-\x20\x7f\\~^:?*\[]|\.\.|@\{{|^/-|\./$|^/(@|HEAD)/$|//|/\.|\.lock/'
           ) AS is_bad_name
    FROM made m
    WINDOW own AS (PARTITION BY chain_id ORDER BY seq)
),
commits AS (
    SELECT * FROM versions
    UNION ALL
    SELECT * REPLACE (0 AS commit_seq, NULL AS parent_seq, NULL AS id, NULL AS reference,
                      'First init' AS message)
    FROM versions WHERE commit_seq = 1
)"""

COMMIT_LOG = f"""{WITH_COMMITS}
SELECT run, commit_seq, parent_seq, branch, chain_id, id, reference FROM commits
"""

COMMIT_METADATA = f"""{WITH_COMMITS}
SELECT run, commit_seq, author_name, author_email, message, commit_unix FROM commits
"""

HISTORY_BRANCHES = f"""{WITH_COMMITS},
spans AS (
    SELECT run, branch, chain_id, is_trunk,
           arg_min(parent_seq, commit_seq) AS first_parent,
           max(commit_seq) AS head_seq,
           arg_max(reference, commit_seq) AS head_reference,
           count(*) AS n_commits
    FROM versions GROUP BY ALL
)
SELECT s.run, s.branch, s.chain_id, s.is_trunk, fork.commit_seq AS fork_seq,
       fork.branch AS parent_branch, head_seq, head_reference, n_commits
FROM spans s LEFT JOIN versions fork ON fork.run = s.run AND fork.commit_seq = first_parent
"""

HISTORY_TAGS = f"""{WITH_COMMITS}
SELECT run, reference AS tag, commit_seq, author_name AS tagger_name,
       author_email AS tagger_email, commit_unix AS tag_unix
FROM versions WHERE NOT is_repeat AND NOT is_bad_name
"""

BRANCH_DIVERGENCE = f"""{WITH_COMMITS},
climbs (run, branch, at_seq, passed) AS (
    SELECT run, branch, max(commit_seq), []::VARCHAR[] FROM versions
    WHERE NOT is_trunk GROUP BY run, branch
    UNION ALL
    SELECT c.run, c.branch, v.parent_seq, list_append(passed, v.branch)
    FROM climbs c JOIN versions v ON v.run = c.run AND v.commit_seq = at_seq
    WHERE NOT v.is_trunk
),
trunks AS (
    SELECT *, max(commit_seq) OVER (PARTITION BY run) - commit_seq AS n_behind
    FROM versions WHERE is_trunk
)
SELECT c.run, c.branch, at_seq AS merge_base_seq, reference AS merge_base_reference,
       len(passed) AS n_ahead, n_behind, list_unique(passed)::INTEGER AS nesting
FROM climbs c JOIN trunks t ON t.run = c.run AND t.commit_seq = at_seq
"""

HISTORY_REJECTS = f"""{WITH_COMMITS}
SELECT 'cycle' AS rule, id, reference, NULL::VARCHAR AS run
FROM links JOIN walks USING (id) WHERE is_tip AND entry_id IS NOT NULL
UNION SELECT 'null_reference', id, reference, NULL FROM members WHERE reference IS NULL
UNION SELECT 'duplicate_tag', id, reference, run FROM versions WHERE is_repeat
UNION SELECT 'bad_name', id, reference, run FROM versions WHERE is_bad_name
"""

SUBSTRING_SKIPS = f"""{WITH_COMMITS},
skips AS (
    SELECT run, reference, count(DISTINCT chain_id) AS n_chains
    FROM visits ANTI JOIN made USING (run, reference) GROUP BY ALL
)
SELECT s.run, s.reference, arg_min(m.reference, commit_seq) AS hidden_by,
       min(commit_seq) AS hidden_by_seq, n_chains
FROM skips s JOIN made m ON m.run = s.run AND contains(m.reference, s.reference)
GROUP BY s.run, s.reference, n_chains
"""

VERSION_FATES = f"""{WITH_COMMITS}
SELECT l.source, l.row_no, l.reference,
       CASE
           WHEN r.id IS NULL THEN 'filtered'
           WHEN v.id IS NOT NULL THEN 'committed'
           WHEN r.id IN (SELECT id FROM visits) THEN 'skipped'
           WHEN r.id IN (SELECT id FROM members) THEN 'rejected'
           WHEN r.id IN (SELECT id FROM walks WHERE entry_id IS NOT NULL) THEN 'cyclic'
           ELSE 'unchained'
       END AS fate,
       v.run, v.commit_seq
FROM lines l
LEFT JOIN registry r ON r.source = l.source AND r.row_no = l.row_no
LEFT JOIN versions v ON v.id = r.id
"""
