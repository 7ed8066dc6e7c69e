"""DuckDB SQL for the registry queries."""

from stemline.queries.exports_sql import WITH_LINES

# DuckDB's lower() maps single characters, so lower_mailbox special-cases dotted I and final sigma.
WITH_REGISTRY = rf"""{WITH_LINES},
registry AS (
    SELECT *,
           coalesce(author, 'no_author_found') AS author_name,
           replace(author_name, ' ', '') AS mailbox,
           lower(regexp_replace(replace(mailbox, 'İ', 'i' || chr(775)),
                                '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS lower_mailbox,
           row_number() OVER (ORDER BY source_rank, row_no) - 1 AS id,
           row_number() OVER (ORDER BY creation_date DESC NULLS LAST, source_rank, row_no) - 1
               AS pos
    FROM lines WHERE selected
)"""

REGISTRY = f"""{WITH_REGISTRY}
SELECT source, row_no, id, pos, reference, based_on, creation_date, target, author, comments,
       archive_date, study_number, expedition_date
FROM registry
"""

DUPLICATE_REFERENCES = f"""{WITH_REGISTRY}
SELECT reference,
       count(*) AS n_rows,
       count(DISTINCT [based_on, creation_date, author, comments]) AS n_variants,
       count(DISTINCT [based_on]) AS n_predecessors,
       arg_min(id, pos) AS winner_id,
       bool_or(based_on IS NOT DISTINCT FROM reference) AS self_based
FROM registry WHERE reference IS NOT NULL
GROUP BY reference HAVING count(*) > 1
"""

DANGLING_PREDECESSORS = f"""{WITH_REGISTRY},
spellings AS (
    SELECT text,
           translate(trim(text, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS loose,
           bool_or(is_reference) AS is_known
    FROM (SELECT unnest([reference, based_on]) AS text, unnest([true, false]) AS is_reference
          FROM lines)
    GROUP BY text
)
SELECT id, reference, based_on,
       CASE
           WHEN based_on = reference THEN 'self'
           WHEN is_known THEN 'filtered_out'
           WHEN loose IN (SELECT loose FROM spellings WHERE is_known) THEN 'spelling'
           ELSE 'unknown'
       END AS cause
FROM registry r JOIN spellings ON text = based_on
WHERE NOT EXISTS (SELECT 1 FROM registry o WHERE o.reference = r.based_on AND o.id != r.id)
"""

AUTHOR_IDENTITIES = f"""{WITH_REGISTRY},
names AS (
    SELECT author_name AS name, lower_mailbox,
           count(*) AS n, min(created_on) AS first_on, max(created_on) AS last_on
    FROM registry GROUP BY ALL
)
SELECT lower_mailbox || '@example.com' AS email,
       first(name ORDER BY n DESC, name) AS usual_name,
       count(*) AS n_spellings,
       sum(n)::BIGINT AS n_versions,
       min(first_on) AS first_on,
       max(last_on) AS last_on
FROM names GROUP BY email
"""
