"""The lineage graph of a registry: parent links and the version chains they form."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemline.lineage.links import link_versions
from stemline.lineage.registry import LINKING_COLUMNS
from stemline.operators.ancestry import Ancestry
from stemline.operators.joins import broadcast_if_small, join_dimension
from stemline.operators.ordering import add_row_numbers
from stemline.operators.parcels import join_on_row_number
from stemline.runtime.scratch import materialize, materialize_and_measure

_IDENTIFIER_COLUMNS = ("source", "row_no", "id", "reference")

# Only narrow columns are included in the links. Long text columns stay in the registry.
_LINK_COLUMNS = ("pos", "id", *LINKING_COLUMNS)


class Lineage:
    """Links and chains of a registry that has ``pos``, ``reference`` and ``based_on``.

    A chain is an acyclic path of at least ``min_length`` rows from a tip to a root via parent
    links. Each group of the ``scope`` columns is treated as a separate registry. ``links`` is
    materialized eagerly, excluding the columns in ``without``; the other tables are built lazily.
    """

    def __init__(
        self,
        registry: DataFrame,
        scope: Sequence[str] = (),
        min_length: int = 2,
        without: Sequence[str] = (),
    ):
        self.registry = registry
        self.scope = list(scope)
        self.min_length = min_length
        projected = registry.select(
            *scope, *[c for c in _LINK_COLUMNS if c in registry.columns]
        )
        self.links, metrics = materialize_and_measure(
            link_versions(projected, scope).drop(*without),
            n_keyless="count_if(reference IS NULL)",
        )
        self.has_keyless_rows = metrics["n_keyless"] > 0

    @property
    def edges(self) -> DataFrame:
        """The links as an edge list, with each row's ``pos`` as its ``node``."""
        return self.links.withColumnRenamed("pos", "node")

    @cached_property
    def ancestry(self) -> Ancestry:
        return Ancestry.of(self.edges)

    def describe(self, df: DataFrame, column: str, *attributes: str) -> DataFrame:
        """Join ``column`` to the links' ``pos``, adding attributes as ``<column>_<attribute>``."""
        aliases = [f"{name} AS {column}_{name}" for name in attributes]
        return join_dimension(
            df, self.links.selectExpr(f"pos AS {column}", *aliases), [column]
        )

    def with_base_references(self, df: DataFrame) -> DataFrame:
        """Add the reference of ``root`` as ``base_reference``, joining against root rows only."""
        roots = self.links.filter("parent IS NULL").select("pos", "reference")
        return join_dimension(df, roots.toDF("root", "base_reference"), ["root"])

    def rooted(self) -> DataFrame:
        """Return the edges with ``root`` and ``depth``, both null for rows that reach a cycle."""
        return self.ancestry.roots(self.edges)

    def endless_tips(self) -> DataFrame:
        """Return the tips that form no chain because their ancestry contains a cycle."""
        cyclic = broadcast_if_small(self.ancestry.endless().selectExpr("node AS pos"))
        return (
            self.links.filter("is_tip")
            .join(cyclic, "pos", "left_semi")
            .drop("parent", "is_tip")
        )

    @cached_property
    def chains(self) -> DataFrame:
        """One row per chain: ``chain_id``, ``chain_len``, ``base_reference``, ``root``, ``tip``."""
        aliases = [
            f"{name} AS tip_{name}"
            for name in _IDENTIFIER_COLUMNS
            if name in self.links.columns
        ]
        tips = self.edges.filter("is_tip").selectExpr(*self.scope, "node", *aliases)
        tip_roots = self.ancestry.roots(tips.select("node")).filter(
            f"depth + 1 >= {self.min_length}"
        )
        chains = tips.join(self.with_base_references(tip_roots), "node").selectExpr(
            "root",
            "* EXCEPT (root, node, depth, base_reference)",
            "node AS tip",
            "int(depth + 1) AS chain_len",
            "base_reference",
        )
        return add_row_numbers(chains, ["tip"], "chain_id", start=1, within=self.scope)

    def members(self, chains: DataFrame, versions: DataFrame) -> DataFrame:
        """Return one row per member of ``chains``, a subset of :attr:`chains`.

        Each row has ``seq``, starting at 1 at the root, and the ``versions`` columns joined on
        ``pos``. Both inputs are read several times and should be materialized.
        """
        tip_key = [
            name for name in ("tip_source", "tip_row_no") if name in chains.columns
        ]
        chain_columns = ["base_reference", "chain_id", "chain_len", *tip_key]
        paths = self.ancestry.walks(
            chains.selectExpr(*chain_columns, "tip AS node"), "chain_len - 1"
        )
        members = paths.selectExpr(
            *chain_columns, "int(chain_len - distance) AS seq", "ancestor AS pos"
        )
        (n_members,) = chains.selectExpr("coalesce(sum(chain_len), 0)").first()
        return join_on_row_number(members, versions, "pos", n_members)

    def first_places(self, chains: DataFrame) -> DataFrame:
        """Return each member's ``pos`` once, with root, chain_id and seq from its first chain.

        Shared ancestors are not duplicated during traversal, so the cost is linear even when the
        total chain length is quadratic, as in a deep lineage where every version is a tip.
        """
        tips = chains.selectExpr(
            "root", "chain_id", "tip AS node", "chain_len - 1L AS depth"
        )
        first_chains = self.ancestry.fold_descendants(
            tips, {"root": "min", "chain_id": "min"}
        )
        return first_chains.selectExpr(
            "node AS pos", "root", "chain_id", "int(depth + 1) AS seq"
        )

    def first_members(self, chains: DataFrame) -> DataFrame:
        """Return :meth:`first_places` joined with the registry's columns."""
        return self.first_places(chains).join(self.registry, "pos")

    @cached_property
    def keyed_chains(self) -> DataFrame:
        """The chains in which every member has a reference. Only these can become commits."""
        if not self.has_keyless_rows:
            return self.chains
        # Only the first two rows per reference can be parents, so a family has at most two parents
        # with a null reference. One ancestor jump for each checks whether a chain includes it.
        keyless_nodes = self.edges.filter("reference IS NULL").select("node")
        candidates = (
            self.edges.filter("based_on IS NULL")
            .selectExpr("parent AS node")
            .distinct()
        )
        keyless_parents = self.ancestry.roots(
            candidates.join(keyless_nodes, "node")
        ).toDF("blocker", "root", "depth")
        tips = self.chains.selectExpr("tip AS node", "root", "chain_len")
        pairs = join_dimension(tips, keyless_parents, ["root"], "inner").filter(
            "depth < chain_len"
        )
        invalid_tips = self.ancestry.jump(pairs, "chain_len - 1 - depth").filter(
            "ancestor = blocker"
        )
        keyed = self.chains.filter("tip_reference IS NOT NULL")
        return materialize(
            keyed.join(invalid_tips.selectExpr("node AS tip"), "tip", "left_anti")
        )


def cluster_by_family(members: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sort :meth:`Lineage.members` within partitions to enable data skipping on family filters.

    Rows keep their partitioning from the join, so repeated rows of a version end up adjacent and
    compress very well.
    """
    return members.sortWithinPartitions(
        *scope, "base_reference", "seq", "pos", "chain_id"
    )


def summarize_families(chains: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate :attr:`Lineage.chains` by root. A null base reference is reported as ''."""
    base_reference = F.expr("coalesce(base_reference, '') AS base_reference")
    return chains.groupBy(*scope, "root", base_reference).agg(
        F.expr("min(chain_id) AS first_chain_id"),
        F.expr("count(*) AS n_chains"),
        F.expr("max(chain_len) AS longest_chain"),
    )


def chain_label() -> Column:
    """Build a chain label of the form ``<base reference>_<chain id>``."""
    return F.expr("concat(coalesce(base_reference, ''), '_', chain_id) AS label")


def select_families(chains: DataFrame, substring: str) -> DataFrame:
    """Filter to rows whose base reference contains the literal ``substring``."""
    return chains.filter(F.col("base_reference").contains(substring))
