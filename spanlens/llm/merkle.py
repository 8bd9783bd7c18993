"""Build a Merkle manifest of a dataset: a root hash that commits to every row, plus a short inclusion proof per row.

Each *group*, such as a language, has its own Merkle tree with the rows as leaves. The roots of these trees, the
*subroots*, are the leaves of a top-level tree. Each level is a table of indexed nodes. A self-join on a computed index
finds every node's siblings, and the first node in each set of siblings then emits the parent. The join key includes the
index, so even a very large group is distributed across all tasks. Only built-in Spark expressions are used.

A digest is the lowercase hex SHA-256 of its concatenated inputs. Digests are hashed into other digests as hex text.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    transform,
)

from spanlens.filesystem import HadoopFolder
from spanlens.functions.sql import columns, quoted, sums
from spanlens.llm.corpus import settle, unnest_carried_columns
from spanlens.operators.joins import lookup_join, union_all
from spanlens.operators.ordered import rank, rank_table, top_per_group
from spanlens.operators.skew import measure_skew
from spanlens.workspace import materialise

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

EMPTY_ROOT = sha256(b"").hexdigest()

# One entry per level, from leaf to root, holding the concatenated binary digests of the left and right siblings.
_PROOF_TYPE = "array<struct<left: binary, right: binary>>"
_NODE_KEYS = ("tree", "index")
_MANIFEST_FILE = "manifest.json"


def leaf_digest(*fields: Column | str) -> Column:
    """Return the digest of a row. Each field is encoded as ``<UTF-8 byte length>:<text>``, or as ``-`` if null."""
    values = [
        (col(quoted(field)) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    ]
    return sha2(concat(*length_prefixed), 256)


def fold(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only if neither was tampered with."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(
            concat(_to_hex(step.left), acc, _to_hex(step.right)), 256
        ),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the digest of all siblings in a proof, ordered by level and then from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: _to_hex(concat(step.left, step.right))), ""
        ),
        256,
    )


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` of a dataset, with materialised tables of its ``leaves`` and intermediate tree nodes."""

    root: str
    fields: tuple[str, ...]
    leaves: DataFrame
    groups: DataFrame
    forest: "_Forest"

    def subroots(self) -> DataFrame:
        """Return the ``subroot`` of each ``group``. Compare these across versions to find which groups changed."""
        return self.groups.selectExpr("tree AS group", "subroot")

    def proofs(self) -> DataFrame:
        """Return each row's pass-through columns, ``leaf`` digest, group ``subroot`` and inclusion ``proof``."""
        return unnest_carried_columns(
            self._with_proofs(self.leaves), ("leaf", "subroot", "proof")
        )

    def verify(self, df: DataFrame, leaf: Column | str = "leaf") -> DataFrame:
        """Add ``folded_root``, recomputed from ``leaf`` and ``proof``, and ``verified``, true if it equals the root."""
        with_root = df.withColumn("folded_root", fold(leaf))
        return with_root.withColumn(
            "verified", col("folded_root").eqNullSafe(self.root)
        )

    def audit(self, replica: DataFrame) -> DataFrame:
        """Check each row of a ``replica`` of the dataset against the root, returning ``doc_id`` and ``verified``.

        Modified or added rows have no proof and fail verification. Only the root must be trusted, not the stored tables.
        """
        unique_leaves = top_per_group(
            self.leaves.select("leaf", *_NODE_KEYS), ["leaf"], _NODE_KEYS, 1
        ).drop("position")
        replica_leaves = materialise(
            lookup_join(
                _hash_leaves(replica, self.fields), unique_leaves, ["leaf"], "left"
            )
        )
        with_proofs = union_all(
            self._with_proofs(replica_leaves.filter("index IS NOT NULL")),
            replica_leaves.filter("index IS NULL"),
        )
        return self.verify(with_proofs).select("doc_id", "verified")

    def differences(self, replica: DataFrame) -> DataFrame:
        """Return each ``doc_id`` and ``leaf`` whose ``replica`` count (``n_present``) and manifest count (``n_pinned``) differ.

        This detects missing rows and duplicated valid rows, which ``audit`` cannot. A modified row appears as one
        missing row and one added row. Unlike ``audit``, this method trusts the stored leaves.
        """
        expected = self.leaves.select(
            "doc_id", "leaf", *columns(n_pinned="1", n_present="0")
        )
        actual = _hash_leaves(
            replica, self.fields, *columns(n_pinned="0", n_present="1")
        )
        counts = (
            union_all(expected, actual)
            .groupBy("doc_id", "leaf")
            .agg(*sums("n_pinned", "n_present"))
        )
        return counts.filter("n_pinned != n_present")

    def write(self, folder: str) -> None:
        """Write the manifest to a new ``folder``. The header is written last, so ``read`` fails on a partial write."""
        levels = [
            level.withColumn("level", lit(i))
            for i, level in enumerate(self.forest.levels)
        ]
        self.leaves.write.parquet(f"{folder}/leaves")
        self.groups.write.parquet(f"{folder}/groups")
        if levels:
            union_all(*levels).write.parquet(f"{folder}/nodes", partitionBy="level")
        header = {
            "root": self.root,
            "fields": self.fields,
            "arity": self.forest.arity,
            "n_levels": len(levels),
        }
        HadoopFolder(self.leaves.sparkSession, str(folder)).publish(
            _MANIFEST_FILE, json.dumps(header).encode()
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        with_group_proofs = lookup_join(
            leaves,
            self.groups.selectExpr("tree", "subroot", "proof AS onward"),
            ["tree"],
        )
        return self.forest.with_proofs(with_group_proofs).withColumn(
            "proof", concat("proof", "onward")
        )


def build_manifest(
    df: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    group: str = "lang",
    arity: int = 2,
    carry: Sequence[str] = ("doc_id",),
) -> Manifest:
    """Build a manifest over the given ``fields`` of ``df``, reading the input only once.

    Within each ``group``, leaves are sorted by ``doc_id``. Every ``arity`` consecutive nodes are hashed into a parent
    until one node remains. A trailing partial set is hashed too, even if it has a single node. Subroots are sorted by
    group, compared as UTF-8 text.

    Null groups sort first and null IDs last. Rows with the same ID are sorted by digest, and each duplicate row is a
    separate leaf. A single leaf is its own subroot, a single subroot is the root, and empty input gives ``EMPTY_ROOT``.
    """
    if arity < 2:
        raise ValueError("a node needs at least two children")
    carried_cols = [struct(*map(quoted, carry)).alias("carried")] if carry else []
    hashed = materialise(
        _hash_leaves(
            df, fields, col(quoted(group)).cast("string").alias("tree"), *carried_cols
        )
    )
    ranked = rank(
        hashed,
        ["tree"],
        [asc_nulls_last("doc_id"), "leaf"],
        measure_skew(hashed, ["tree"]),
    )
    leaves = settle(ranked.withColumn("index", col("position") - 1).drop("position"))
    forest = _Forest.over(leaves.selectExpr(*_NODE_KEYS, "n", "leaf AS digest"), arity)

    position_cols = columns(
        group="tree", tree="''", index="position - 1", n=f"{forest.tops.count()}L"
    )
    subroots = rank_table(forest.tops, ["tree"]).select("digest", *position_cols)
    top_tree = _Forest.over(subroots.drop("group"), arity)
    groups = materialise(
        top_tree.with_proofs(subroots).selectExpr(
            "group AS tree", "digest AS subroot", "proof"
        )
    )
    root_row = top_tree.tops.first()
    return Manifest(
        root_row.digest if root_row else EMPTY_ROOT,
        tuple(fields),
        leaves,
        groups,
        forest,
    )


def read(spark: SparkSession, folder: str, root: str | None = None) -> Manifest:
    """Load a manifest from ``folder``. Raise ``ValueError`` if a trusted ``root`` is given and does not match."""
    header = json.loads(HadoopFolder(spark, str(folder)).read_text(_MANIFEST_FILE))
    if root not in (None, header["root"]):
        raise ValueError(
            f"the manifest in {folder} has the root {header['root']}, not {root}"
        )
    leaves, groups = (
        spark.read.parquet(f"{folder}/{table}") for table in ("leaves", "groups")
    )
    levels = tuple(
        spark.read.parquet(f"{folder}/nodes/level={i}")
        for i in range(header["n_levels"])
    )
    forest = _Forest(
        header["arity"], levels, groups.selectExpr("tree", "subroot AS digest")
    )
    return Manifest(header["root"], tuple(header["fields"]), leaves, groups, forest)


def _hash_leaves(
    df: DataFrame, fields: Sequence[str], *extra_cols: Column
) -> DataFrame:
    return df.select(
        col("doc_id").cast("long"), leaf_digest(*fields).alias("leaf"), *extra_cols
    )


@dataclass(frozen=True)
class _Forest:
    """Merkle trees over indexed nodes. ``levels`` holds each node's proof ``step``, and ``tops`` holds the roots."""

    arity: int
    levels: tuple[DataFrame, ...]
    tops: DataFrame

    @classmethod
    def over(cls, nodes: DataFrame, arity: int) -> Self:
        """Build trees bottom-up from materialised ``nodes`` with ``tree``, ``index``, ``digest`` and leaf count ``n``."""
        levels = []
        roots = [nodes.filter("n = 1")]
        max_width = nodes.agg(F.max("n")).first()[0] or 0
        parent_digest = sha2(concat("digest", _to_hex(col("step.right"))), 256).alias(
            "digest"
        )
        parent_cols = [
            "tree",
            *columns(index=f"index div {arity}", n=f"(n + {arity - 1}) div {arity}"),
            parent_digest,
        ]
        while max_width > 1:
            levels.append(materialise(_with_siblings(nodes.filter("n > 1"), arity)))
            nodes = levels[-1].filter(f"index % {arity} = 0").select(*parent_cols)
            max_width = -(-max_width // arity)
            roots.append(nodes.filter("n = 1"))
        return cls(
            arity,
            tuple(levels),
            materialise(union_all(*roots).select("tree", "digest").hint("rebalance")),
        )

    def with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add the inclusion ``proof`` from each leaf to the root of its tree.

        Proofs are propagated top-down, so each level extends them once per node rather than once per descendant leaf.
        """

        def join_proofs(
            nodes: DataFrame, proofs: DataFrame | None, join_key_expr: str
        ) -> DataFrame:
            empty_proof = array().cast(_PROOF_TYPE)
            if proofs is None:
                return nodes.withColumn("proof", empty_proof)
            joined = lookup_join(
                nodes.withColumn("source", expr(join_key_expr)),
                proofs.hint("merge"),
                ["tree", "source"],
                "left",
            )
            return joined.withColumn("proof", coalesce("proof", empty_proof)).drop(
                "source"
            )

        proofs = None
        for level in reversed(self.levels):
            with_parent_proofs = join_proofs(level, proofs, f"index div {self.arity}")
            proofs = with_parent_proofs.select(
                "tree", *columns(source="index", proof="concat(array(step), proof)")
            )
        return join_proofs(leaves, proofs, "index")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add each node's proof ``step``: its siblings' digests, found by a self-join on their computed indexes."""
    shifted_index = f"index - index % {arity} + (index + shift) % {arity}"
    sibling_index = (
        "index ^ 1"
        if arity == 2
        else f"explode(transform(sequence(1, {arity - 1}), shift -> {shifted_index}))"
    )
    siblings = nodes.selectExpr(
        "tree", "index AS sibling", "unhex(digest) AS other"
    ).hint("merge")
    joined = lookup_join(
        nodes.selectExpr("*", f"{sibling_index} AS sibling"),
        siblings,
        ["tree", "sibling"],
        "left",
    )

    def concat_siblings_sql(comparison: str) -> str:
        digests = f"filter(siblings, each -> each.other IS NOT NULL AND each.sibling {comparison} index).other"
        return f"aggregate({digests}, x'', (so_far, other) -> concat(so_far, other))"

    if arity == 2:
        grouped = joined.selectExpr("*", "array(struct(sibling, other)) AS siblings")
    else:
        grouped = joined.groupBy(*nodes.columns).agg(
            *columns(siblings="sort_array(collect_list((sibling, other)))")
        )
    return grouped.select(
        *nodes.columns,
        *columns(
            step=f"struct({concat_siblings_sql('<')} AS left, {concat_siblings_sql('>')} AS right)"
        ),
    )


def _to_hex(digests: Column) -> Column:
    return lower(F.hex(digests))
