"""Merkle manifest for a corpus: a root digest that covers every row, and a short inclusion proof per row.

Each group of rows, such as a source, has its own tree, whose root (``subroot``) is a leaf of a top-level tree
(stored as ``crown``). Each level hashes runs of ``arity`` consecutive nodes, including a shorter final run, into
parents until one node remains. Digests are SHA-256 in lowercase hex, and parents hash the hex strings.

Each level takes one window pass. A node's siblings are read with fixed-offset lag and lead calls, masked by the
node's slot and the length of its run. The first node of each run computes the parent hash.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    transform,
)

from kindred.plans.ordering import with_positions
from kindred.plans.scratch import ScratchScope, measured
from kindred.plans.skew import HotKeys, salted_join
from kindred.sources import files

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
HEADER_FILE = "_manifest.json"
# Number of sibling runs per window partition, which bounds partition size regardless of tree size.
RUNS_PER_WINDOW = 16

_EMPTY_PROOF = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or as ``-`` if it is null."""
    values = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, which lists the ``before`` and ``after`` siblings per level."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step.before, digest, step.after), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and from left to right."""
    return sha2(
        array_join(transform(proof, lambda step: concat(step.before, step.after)), ""),
        256,
    )


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees stored at ``path`` and their ``root`` digest, which is None for an empty corpus."""

    spark: SparkSession
    path: str
    fields: Sequence[str]
    id_col: str
    group_col: str
    arity: int
    root: str | None

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        *,
        arity: int = 3,
        id_col: str = "doc_id",
        group_col: str = "source",
    ) -> "Manifest":
        """Hash the ``fields`` of every row and write the trees to a new directory. Only digests are shuffled.

        Leaves are sorted by id, nulls first, and then by digest; each duplicate row gets its own leaf.
        Groups are sorted by their UTF-8 bytes, nulls first. Texts are never truncated, and an empty string
        hashes differently from null. Other columns are ignored and cannot cause name collisions. Empty
        input gives a manifest with no entries.
        """
        if arity < 2:
            raise ValueError(f"arity must be at least 2, got {arity}")
        spark = docs.sparkSession
        files.raise_if_exists(spark, path)
        group_trees = _Forest(spark, f"{path}/trees", arity)
        top_tree = _Forest(spark, f"{path}/crown", arity)
        # Wrap the join key in an array to make joins null-safe.
        tree_key = array(col(group_col).cast("string")).alias("tree")
        group_trees.grow(
            docs.select(
                tree_key,
                array(id_col).alias("name"),
                leaf_digest(fields).alias("digest"),
            )
        )
        top_tree.grow(
            group_trees.roots().selectExpr("0 AS tree", "tree AS name", "digest")
        )
        root = top_tree.roots().first()
        header = {
            "fields": list(fields),
            "id_col": id_col,
            "group_col": group_col,
            "arity": arity,
        }
        files.write_small_text(
            spark,
            f"{path}/{HEADER_FILE}",
            json.dumps(header | {"root": root and root.digest}),
        )
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a fully written manifest from ``path``."""
        return cls(
            spark,
            path,
            **json.loads(files.read_small_text(spark, f"{path}/{HEADER_FILE}")),
        )

    def entries(self) -> DataFrame:
        """Return each row's id, group, ``leaf``, ``subroot``, ``root`` and ``proof``; see :func:`root_from_proof`."""
        return self._proved(self._forest("trees").level(0))

    def audit(self, docs: DataFrame) -> DataFrame:
        """Return :meth:`entries` with a ``folded_root`` recomputed from ``docs`` and a ``verified`` flag.

        Entries are matched to rows by a null-safe join on id. If several rows match, an unchanged one is preferred,
        then the one with the lowest digest. If none match, ``folded_root`` is null and ``verified`` is false.
        """
        leaves = manifest_leaves = self._forest("trees").level(0)
        actual_leaves = measured(self._leaves_of(docs))
        exact_matches = actual_leaves.selectExpr("*", "digest AS unchanged")
        min_digests = actual_leaves.groupBy("name").agg(expr("min(digest) AS lowest"))
        for lookup, join_keys in (
            (exact_matches, ["name", "digest"]),
            (min_digests, ["name"]),
        ):
            leaves = salted_join(
                leaves,
                lookup,
                join_keys,
                HotKeys.find(manifest_leaves, join_keys),
                "left",
            )
        recomputed_root = root_from_proof(
            coalesce("unchanged", "lowest"), col("proof")
        ).alias("folded_root")
        return self._proved(leaves, recomputed_root).withColumn(
            "verified", expr("folded_root <=> root")
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the id and ``leaf`` of each distinct row in ``docs`` added or changed since the manifest was built."""
        manifest_leaves = (
            self._forest("trees").level(0).select("name", "digest").distinct()
        )
        unmatched = self._leaves_of(docs).join(
            manifest_leaves, ["name", "digest"], "left_anti"
        )
        return unmatched.selectExpr("name[0]", "digest").toDF(self.id_col, "leaf")

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Diff against a ``previous`` manifest, returning id, group and ``change`` ("added", "removed" or "changed").

        No text is read, and groups with matching subroots are skipped. A row that changes group is reported as removed
        from one and added to the other. Rows with a duplicate or null id are compared as a multiset.
        """
        if (*self.fields, self.id_col, self.group_col) != (
            *previous.fields,
            previous.id_col,
            previous.group_col,
        ):
            raise ValueError("both manifests must have the same fields, id and group")
        new_trees = self._forest("trees")
        old_trees = previous._forest("trees")

        def union_versions(new: DataFrame, old: DataFrame) -> DataFrame:
            return new.withColumn("is_new", lit(True)).unionByName(
                old.withColumn("is_new", lit(False))
            )

        unmatched_roots = (
            union_versions(new_trees.roots(), old_trees.roots())
            .groupBy("tree", "level", "digest")
            .count()
            .filter("count = 1")
        )
        changed_trees = measured(unmatched_roots.select("tree").distinct())
        leaves = union_versions(new_trees.level(0), old_trees.level(0))
        change_expr = """CASE WHEN sum(n_old) = 0 THEN 'added' WHEN sum(n_new) = 0 THEN 'removed'
                         WHEN any(n_new != n_old) THEN 'changed' END AS change"""
        return (
            salted_join(
                leaves,
                changed_trees,
                ["tree"],
                HotKeys.find(leaves, ["tree"]),
                "left_semi",
            )
            .groupBy("tree", "name", "digest")
            .agg(
                expr("count_if(is_new) AS n_new"), expr("count_if(NOT is_new) AS n_old")
            )
            .groupBy("tree", "name")
            .agg(expr(change_expr))
            .filter("change IS NOT NULL")
            .selectExpr("name[0]", "tree[0]", "change")
            .toDF(self.id_col, self.group_col, "change")
        )

    def _forest(self, name: str) -> "_Forest":
        return _Forest(self.spark, f"{self.path}/{name}", self.arity)

    def _leaves_of(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            array(self.id_col).alias("name"), leaf_digest(self.fields).alias("digest")
        ).distinct()

    def _proved(self, leaves: DataFrame, *extra_cols: Column) -> DataFrame:
        group_trees = self._forest("trees")
        top_tree = self._forest("crown")
        subroot_proofs = top_tree.prove(
            top_tree.level(0),
            top_tree.roots().selectExpr("tree", "level", f"{_EMPTY_PROOF} AS proof"),
        )
        subroots = group_trees.roots().selectExpr("tree", "level", "digest AS subroot")
        subroots_with_proofs = measured(
            subroots.join(subroot_proofs.selectExpr("name AS tree", "proof"), "tree")
        )
        return group_trees.prove(leaves, subroots_with_proofs).select(
            expr("name[0]").alias(self.id_col),
            expr("tree[0]").alias(self.group_col),
            col("digest").alias("leaf"),
            "subroot",
            lit(self.root).cast("string").alias("root"),
            "proof",
            *extra_cols,
        )


@dataclass(frozen=True)
class _Forest:
    """Merkle trees stored as Parquet partitioned by level, with the leaves at level 0.

    Each node has a ``tree`` key, a ``position`` among the ``width`` nodes of that tree and level, a
    ``digest`` and its ``siblings``. Leaves also have a ``name``.
    """

    spark: SparkSession
    path: str
    arity: int

    def grow(self, leaves: DataFrame) -> None:
        """Build and write the trees from ``(tree, name, digest)`` leaves."""
        with ScratchScope(self.spark):
            # A unique tiebreaker lets duplicate rows spread across range partitions.
            leaves = measured(
                leaves.withColumn("serial", monotonically_increasing_id())
            )
            nodes = with_positions(leaves, ["tree"], ["name", "digest", "serial"]).drop(
                "serial"
            )
            max_width = (
                leaves.groupBy("tree")
                .count()
                .agg(expr("coalesce(max(count), 0)"))
                .first()[0]
            )
            height = next(
                height for height in range(64) if self.arity**height >= max_width
            )
            for level in range(height + 1):
                self._with_siblings(nodes).write.parquet(f"{self.path}/level={level}")
                nodes = self._parents(self.level(level))

    def level(self, level: int) -> DataFrame:
        """Read the nodes at the given level."""
        return self.spark.read.parquet(f"{self.path}/level={level}")

    def roots(self) -> DataFrame:
        """Read the root node of each tree, with its ``level``."""
        return self.spark.read.parquet(self.path).filter("width = 1")

    def prove(self, leaves: DataFrame, roots: DataFrame) -> DataFrame:
        """Propagate the columns of ``roots`` down to ``leaves``, prepending each level's siblings to ``proof``.

        ``roots`` has one row per ``tree``, with the ``level`` of its root.
        """
        all_nodes = self.spark.read.parquet(self.path)
        prev_level = None
        inherited_cols = [name for name in roots.columns if name != "level"]
        for level in reversed(range(len(files.list_names(self.spark, self.path)))):
            parents = roots.filter(f"level = {level}").selectExpr(
                *inherited_cols, "0L AS parent"
            )
            if prev_level is not None:
                parents = parents.unionByName(
                    prev_level.selectExpr(*inherited_cols, "position AS parent")
                )
            nodes = all_nodes.filter(f"level = {level}") if level else leaves
            prev_level = (
                nodes.withColumn("parent", expr(f"position DIV {self.arity}"))
                .join(parents, ["tree", "parent"], "left")
                .withColumn(
                    "proof",
                    expr("IF(width > 1, array_prepend(proof, siblings), proof)"),
                )
            )
        return prev_level

    def _with_siblings(self, nodes: DataFrame) -> DataFrame:
        bucketed = nodes.selectExpr(
            "*",
            f"position DIV {self.arity * RUNS_PER_WINDOW} AS stretch",
            f"position % {self.arity} AS slot",
            f"least({self.arity}, width - position + position % {self.arity}) AS run_length",
        )
        window = "OVER (PARTITION BY tree, stretch ORDER BY position)"
        offsets = range(1, self.arity)
        left_siblings = ", ".join(
            f"IF(slot >= {n}, lag(digest, {n}) {window}, '')" for n in reversed(offsets)
        )
        right_siblings = ", ".join(
            f"IF(slot + {n} < run_length, lead(digest, {n}) {window}, '')"
            for n in offsets
        )
        siblings = f"struct(concat({left_siblings}) AS before, concat({right_siblings}) AS after) AS siblings"
        return bucketed.selectExpr(*nodes.columns, siblings)

    def _parents(self, nodes: DataFrame) -> DataFrame:
        return nodes.filter(f"width > 1 AND position % {self.arity} = 0").selectExpr(
            "tree",
            f"position DIV {self.arity} AS position",
            f"(width + {self.arity - 1}) DIV {self.arity} AS width",
            "sha2(concat(digest, siblings.after), 256) AS digest",
        )
