"""DuckDB SQL equivalents of the version chain queries."""

from stemline.queries.kinship_sql import WITH_WALKS

WITH_CHAINS = f"""{WITH_WALKS},
chains AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY tip.pos) AS chain_id,
           root.reference AS base_reference,
           tip.reference AS tip_reference,
           list_reverse(path) AS ids
    FROM walks w JOIN links tip ON tip.id = w.id JOIN links root ON root.id = path[-1]
    WHERE tip.is_tip AND entry_id IS NULL AND len(path) > 1
),
members AS MATERIALIZED (
    SELECT *
    FROM (SELECT chain_id, base_reference, unnest(ids) AS id,
                 generate_subscripts(ids, 1)::INTEGER AS seq
          FROM chains)
    JOIN links USING (id)
)"""

VERSION_CHAINS = f"""{WITH_CHAINS}
SELECT chain_id, seq, base_reference, id, reference, based_on, creation_date FROM members
"""

CHAIN_SUMMARY = f"""{WITH_CHAINS}
SELECT chain_id, base_reference, concat(base_reference, '_', chain_id) AS label,
       len(ids)::INTEGER AS chain_len, tip_reference
FROM chains
"""

BASE_REFERENCES = f"""{WITH_CHAINS}
SELECT coalesce(base_reference, '') AS base_reference,
       row_number() OVER (ORDER BY min(chain_id)) AS list_no,
       min(chain_id) AS first_chain_id,
       count(DISTINCT chain_id) AS n_chains,
       count(DISTINCT id) AS n_versions,
       max(seq) AS longest_chain
FROM members GROUP BY members.base_reference
"""
