"""Build a Merkle manifest of a table: a root digest covering all rows, with a short inclusion proof for each row.

Each group has its own tree with rows as leaves, and the group roots (subroots) are the leaves of a top-level tree.
Internal nodes are content-addressed, stored as (digest, children) records. A leaf's address is its group's rank
followed by its rank within the group, where each digit is a child index. A proof is built by following those digits
from the root, collecting the siblings at each level, and reversing the result.

Requests with a common address prefix share a traversal, so each node is expanded once regardless of how many leaves
are below it. No step collects more than one node's children, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import is_true, quoted
from statloom.operators.joins import join_null_safe, join_skewed_lookup
from statloom.operators.ordered import number_rows
from statloom.operators.reshape import union_all
from statloom.sources.outputs import Outputs
from statloom.workspace import materialize, create_local_df

FAN_OUT = 8
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Levels down to this depth have at most 8^4 nodes regardless of table size, so they are safe to broadcast.
_BROADCAST_DEPTH = 4
_HEADER_SCHEMA = (
    "root string, key string, columns array<string>, group_digits int, height int"
)
_PROOF_PATH_SCHEMA = "address string, digest string, subroot string, passed array<struct<before: binary, after: binary>>"


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree with a `root` (null for an empty table), `leaves` (key, leaf, address), `nodes` (digest, children).

    Leaves are digests of `columns`. An address has at most `height` digits; the first `group_digits` select the group.
    """

    root: str | None
    key: str
    columns: Sequence[str]
    group_digits: int
    height: int
    leaves: DataFrame
    nodes: DataFrame

    def save(self, folder: str) -> None:
        """Write the manifest as Parquet tables named after the root digest. The header is written last."""
        outputs = Outputs(self.leaves.sparkSession, folder)
        header = [
            (self.root, self.key, list(self.columns), self.group_digits, self.height)
        ]
        outputs.publish_all(
            {f"leaves-{self.root}": self.leaves, f"nodes-{self.root}": self.nodes}
        )
        outputs.publish(
            "header", create_local_df(self.leaves.sparkSession, header, _HEADER_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load the most recent fully written manifest from `folder`."""
        outputs = Outputs(spark, folder)
        header = outputs.read("header").first()
        return cls(
            *header,
            outputs.read(f"leaves-{header.root}"),
            outputs.read(f"nodes-{header.root}"),
        )


def row_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of the concatenated values, each encoded as "<byte length>:<text>", or as "-" if null."""
    texts = [F.col(quoted(name)).cast("string") for name in columns]
    fields = [
        F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
        for text in texts
    ]
    return F.sha2(F.concat(*fields), 256)


def _leaf_path_digits(rank: str, size: str) -> Column:
    """Return the root-to-leaf path as digits for a tree with `size` leaves. The path is empty for a single leaf."""
    width = f"length(conv({size} - 1, 10, {FAN_OUT}))"
    return F.expr(
        f"if({size} = 1, '', lpad(conv({rank}, 10, {FAN_OUT}), {width}, '0'))"
    )


def _build_tree_levels(leaves: DataFrame, max_width: int) -> list[DataFrame]:
    """Build all tree levels bottom-up from `leaves` (tree, rank, size, digest). Internal levels include `children`."""
    levels = [leaves]
    while max_width > 1:
        rank_expr = f"rank div {FAN_OUT} as rank"
        size_expr = f"(size + {FAN_OUT - 1}) div {FAN_OUT} as size"
        nodes = (
            levels[-1]
            .filter("size > 1")
            .selectExpr("tree", rank_expr, size_expr, "struct(rank, digest) as child")
        )
        child_digests = F.sort_array(F.collect_list("child"))["digest"]
        parents = nodes.groupBy("tree", "rank", "size").agg(
            child_digests.alias("children")
        )
        levels.append(
            materialize(
                parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256))
            )
        )
        max_width = -(-max_width // FAN_OUT)
    return levels


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
    key: str = "doc_id",
    group: str = "lang",
) -> Manifest:
    """Build a manifest over `columns`, with one tree per `group` value and leaves in ascending `key` order.

    Each run of up to `FAN_OUT` consecutive nodes is hashed into a parent, level by level, until one node remains. Null
    groups and keys sort first, and ties on key are broken by digest. Duplicate rows each get a leaf. Null and empty
    texts hash differently, and long texts are not truncated. Other columns are ignored. An empty table has no root.
    """
    rows = docs.select(
        F.struct(F.col(quoted(group))).alias("group"),
        F.col(quoted(key)).alias("key"),
        row_digest(columns).alias("digest"),
        F.monotonically_increasing_id().alias("copy"),
    )
    ranked = number_rows(materialize(rows), ["group", "key", "digest", "copy"])
    groups = ranked.groupBy("group").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    groups = number_rows(groups, ["first"], "tree").withColumn(
        "tree", F.col("tree") - 1
    )
    n_groups, max_group_size = groups.agg(F.count("*"), F.max("size")).first()
    leaves = join_skewed_lookup(ranked, groups, ["group"], "size", "inner").withColumn(
        "rank", F.expr("place - first")
    )

    group_levels = _build_tree_levels(leaves, max_group_size or 0)
    subroots = union_all(
        [level.filter("size = 1").select("tree", "digest") for level in group_levels]
    )
    top_levels = _build_tree_levels(
        subroots.selectExpr(
            "tree as rank", "0 as tree", f"{n_groups}L as size", "digest"
        ),
        n_groups,
    )
    records = [
        level.select("digest", "children")
        for level in (*group_levels[1:], *top_levels[1:])
    ]
    nodes = union_all(
        [
            create_local_df(
                docs.sparkSession, [], "digest string, children array<string>"
            ),
            *records,
        ]
    )
    address = F.concat(
        _leaf_path_digits("tree", f"{n_groups}L"), _leaf_path_digits("rank", "size")
    )
    return Manifest(
        top_levels[-1].first().digest if n_groups else None,
        key,
        tuple(columns),
        len(top_levels) - 1,
        len(top_levels) + len(group_levels) - 2,
        leaves.select("key", F.col("digest").alias("leaf"), address.alias("address")),
        materialize(nodes.dropDuplicates(["digest"])),
    )


def _descend_one_level(
    expanded: DataFrame, requests: DataFrame, group_digits: int, *keep_cols: str
) -> DataFrame:
    """Join each request to its expanded parent node and select the child indexed by the last digit of its address."""
    parents = expanded.withColumnRenamed("address", "parent")
    joined = requests.withColumn(
        "parent", F.expr("left(address, length(address) - 1)")
    ).join(parents, "parent", "left")
    before, after = (
        f"unhex(array_join(slice(children, {span}), ''))"
        for span in ("1, pick", f"pick + 2, {FAN_OUT}")
    )
    return joined.withColumn(
        "pick", F.expr("try_cast(right(address, 1) as int)")
    ).selectExpr(
        *keep_cols,
        "address",
        "get(children, pick) as digest",
        f"if(length(address) = {group_digits}, get(children, pick), subroot) as subroot",
        f"array_append(passed, struct({before} as before, {after} as after)) as passed",
    )


def build_inclusion_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add the `leaf`, `subroot` and `proof` for each address in `requests` (address, ...).

    A proof has one step per level from leaf to root, holding the concatenated sibling digests `before` and `after` the
    node. Null or unknown addresses get nulls. Existing columns with these three names are overwritten.
    """
    spark = requests.sparkSession
    digits = manifest.group_digits
    lookups = materialize(requests.select("address", F.struct("*").alias("request")))
    parents = materialize(
        lookups.selectExpr("left(address, length(address) - 1) as address").distinct()
    )
    frontier = create_local_df(
        spark,
        [("", manifest.root, None if digits else manifest.root, [])],
        _PROOF_PATH_SCHEMA,
    )
    expanded = []
    for depth in range(manifest.height):
        if expanded:
            prefixes = parents.filter(F.length("address") >= depth).selectExpr(
                f"left(address, {depth}) as address"
            )
            frontier = _descend_one_level(expanded[-1], prefixes.distinct(), digits)
        frontier = F.broadcast(frontier) if depth <= _BROADCAST_DEPTH else frontier
        expanded.append(
            materialize(frontier.join(manifest.nodes, "digest").drop("digest"))
        )
    if expanded:
        resolved = _descend_one_level(union_all(expanded), lookups, digits, "request")
    else:
        resolved = lookups.join(frontier, "address", "left")
    hex_encode = "step -> struct(lower(hex(step.before)) as before, lower(hex(step.after)) as after)"
    request = F.col("request").withField("leaf", F.col("digest"))
    for name, value in {
        "subroot": "subroot",
        "proof": f"transform(reverse(passed), {hex_encode})",
    }.items():
        request = request.withField(name, F.expr(f"if(digest is null, null, {value})"))
    return resolved.select(request.alias("request")).select("request.*")


def fold(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its proof. Comparing it to a trusted root is enough to verify a row."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(
            F.concat(step["before"], digest, step["after"]), 256
        ),
    )


def verify_against_manifest(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify each row of `docs`, returning its key, `leaf`, `subroot`, `proof`, `folded_root` and `verified`.

    The leaf, subroot and proof come from the manifest; `folded_root` is recomputed from the row's current digest and
    that proof. If several leaves share a key (including null), the first with a matching digest is used, falling back
    to the first for that key. Keys missing from the manifest get nulls and fail verification. Each input row produces
    one output row, and other columns are ignored.
    """
    rows = docs.select(
        F.col(quoted(manifest.key)).alias("key"),
        row_digest(manifest.columns).alias("now"),
    )
    by_leaf = materialize(
        manifest.leaves.groupBy("key", F.col("leaf").alias("now")).agg(
            F.min("address").alias("equal")
        )
    )
    by_key = by_leaf.groupBy("key").agg(F.min("equal").alias("first"))
    matched = join_null_safe(
        join_null_safe(rows, by_leaf, ["key", "now"], "left"), by_key, ["key"], "left"
    )
    proofs = build_inclusion_proofs(
        manifest, matched.selectExpr("key", "now", "coalesce(equal, first) as address")
    )
    with_roots = proofs.withColumn("folded_root", fold(F.col("now"), F.col("proof")))
    verified = is_true(F.col("folded_root") == F.lit(manifest.root)).alias("verified")
    return with_roots.select(
        F.col("key").alias(manifest.key),
        "leaf",
        "subroot",
        "proof",
        "folded_root",
        verified,
    )
