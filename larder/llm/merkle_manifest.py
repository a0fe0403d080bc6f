"""A manifest of a table as a tree of digests, with a proof for every row.

Every row becomes a leaf: the SHA-256 of its values. The leaves of one source,
in the order of their ids, are joined in runs of ``WIDTH``; the digest of a
run's digests is their parent, level by level, until one is left. The sources'
own roots are joined in the same way to one root for the whole table. A change
of any value changes the root, and the proof of a row (the digests beside its
path) shows without the other rows whether it belongs to a given root.

Proofs are found by pointer jumping. Every node first knows its parent and the
digests beside it. Joining this table with itself doubles the distance that a
node's proof covers, so a tree of 2^k levels takes k joins. Each join needs only
nodes that are high enough, of which there are few; no join has many rows for
one key unless the other side is small enough for Spark to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.corpus import stored
from larder.operators.ranking import global_positions
from larder.session import new_run_folder

#: Consecutive digests that are joined to one.
WIDTH = 3
#: The tree over the roots of all sources.
TOP = -1
NODE = ("tree", "level", "index")
PARENT = tuple(f"up_{c}" for c in NODE)


def digest_of(*values: Column) -> Column:
    """Lower-case hex SHA-256 of texts written one after another."""
    return F.sha2(F.concat(*values).cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row's values: ``-`` for null, else the length in bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return digest_of(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ])


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda digest, beside: digest_of(_hex(beside["left"]), digest, _hex(beside["right"])))


def proof_text(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf's level upwards, left to right."""
    return F.array_join(F.transform(proof, lambda beside: F.concat(_hex(beside["left"]), _hex(beside["right"]))), "")


def _levels(leaves: int) -> int:
    """How many times ``leaves`` digests are joined until one is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // WIDTH), levels + 1
    return levels


def _numbered(documents: DataFrame, values: Sequence[str], source: str, order: str, keep: Sequence[str]) -> DataFrame:
    """Leaves with the number of their source and their place in it.

    Places come from one sort over all tasks, so a source that holds most rows is spread over many of them.
    """
    spark = documents.sparkSession
    leaves = stored(documents.select(
        F.col(f"`{source}`").cast("string").alias("source"), F.col(f"`{order}`").alias("place"),
        F.unhex(leaf_digest(*[F.col(f"`{v}`") for v in values])).alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"),
    ), "manifest-leaves")
    first = [F.col(c).asc_nulls_first() for c in ("source", "place", "digest")]
    leaves = global_positions(leaves, first, new_run_folder(spark, "manifest-order"))
    sources = leaves.groupBy("source").agg(F.min("_pos").alias("start"), F.count("*").alias("nodes"))
    sources = global_positions(sources, [F.col("start")], new_run_folder(spark, "manifest-sources"))
    sources = sources.select(F.col("source").alias("name"), "start", "nodes", F.col("_pos").alias("tree"))
    return leaves.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("_pos") - F.col("start")).alias("index"), "nodes", "digest", "kept"
    )


def _joined_once(nodes: DataFrame, label: str) -> DataFrame:
    """The runs of one level: each has its parent's place and digest, and the joined nodes in order."""
    own = [c for c in nodes.columns if c not in ("tree", "nodes")]
    runs = nodes.groupBy("tree", F.expr(f"index div {WIDTH}").alias("parent"), "nodes").agg(
        F.array_sort(F.collect_list(F.struct(*own))).alias("run")
    )
    digest = digest_of(F.array_join(F.transform("run", lambda n: _hex(n["digest"])), ""))
    return stored(runs.select(
        "tree", F.col("parent").alias("index"), F.expr(f"(nodes + {WIDTH - 1}) div {WIDTH}").alias("nodes"),
        F.unhex(digest).alias("digest"), "run",
    ), label)


def _steps(runs: DataFrame, level: int, *more: str) -> DataFrame:
    """Every node of a level with its parent and the digests to its left and right."""
    def beside(first: Column, count: Column) -> Column:
        return F.unhex(F.array_join(F.transform(F.slice("run", first, count), lambda n: F.hex(n["digest"])), ""))

    # The root of a source is the same node as its leaf in the tree over all sources.
    ends = (F.col("nodes") == 1) & (F.col("tree") != TOP)
    sides = F.struct(beside(F.lit(1), F.col("at")).alias("left"), beside(F.col("at") + 2, F.lit(WIDTH)).alias("right"))
    return runs.select("*", F.posexplode("run").alias("at", "node")).select(
        "tree", F.lit(level).alias("level"), F.col("node.index").alias("index"),
        F.when(ends, TOP).otherwise(F.col("tree")).alias("up_tree"),
        F.when(ends, 0).otherwise(level + 1).alias("up_level"),
        F.when(ends, F.col("tree")).otherwise(F.col("index")).alias("up_index"),
        F.array(sides).alias("proof"), *[F.col(f"node.{c}") for c in more],
    )


def _prolonged(lower: DataFrame, upper: DataFrame) -> DataFrame:
    """Proofs continued by those of the nodes they lead to; at the root they stay."""
    further = upper.select(
        *[F.col(c).alias(f"at_{c}") for c in NODE], *[F.col(c).alias(f"next_{c}") for c in PARENT],
        F.col("proof").alias("further"),
    )
    same = [F.col(up) == F.col(f"at_{c}") for up, c in zip(PARENT, NODE)]
    done = F.col("further").isNull()
    return lower.join(further, same, "left").select(
        *[c for c in lower.columns if c not in (*PARENT, "proof")],
        *[F.when(done, F.col(c)).otherwise(F.col(f"next_{c}")).alias(c) for c in PARENT],
        F.when(done, F.col("proof")).otherwise(F.concat("proof", "further")).alias("proof"),
    )


def prove(
    documents: DataFrame, values: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    source: str = "source", order: str = "doc_id", keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """One row per input row: the ``keep`` columns, leaf, subroot, root and proof.

    ``values`` are the columns under the digest, in this order. ``proof`` is an
    array with one (left, right) pair of joined digests for each level. Rows
    without a source form a source of their own, which comes first, as does a
    missing id. Equal rows are separate leaves. An empty table has no rows and
    no root. The columns to keep travel with every proof, so they should be small.
    """
    leaves = stored(_numbered(documents, values, source, order, keep), "manifest-numbered")
    sizes = leaves.agg(F.max("nodes").alias("most"), F.max("tree").alias("last")).first()
    height, trees = _levels(sizes.most or 0), (sizes.last or 0) + 1
    top_height = _levels(trees)
    own_levels = sum(((F.col("nodes") > WIDTH**k).cast("int") for k in range(height)), F.lit(0))
    leaves = leaves.withColumn("levels", own_levels)

    inner, roots, nodes = [], [leaves.where("nodes = 1").select("tree", "digest")], leaves.where("nodes > 1")
    for level in range(height):
        runs = _joined_once(nodes, f"manifest-{level}")
        if level == 0:
            paths = _steps(runs, 0, "digest", "kept", "levels")
        else:
            inner.append(_steps(runs, level).withColumn("height", F.lit(level)))
        above = runs.drop("run")
        roots.append(above.where("nodes = 1").select("tree", "digest"))
        nodes = above.where("nodes > 1")

    top = roots[0]
    for more in roots[1:]:
        top = top.unionByName(more)
    nodes = top.select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("index"), F.lit(trees).cast("long").alias("nodes"), "digest"
    )
    for level in range(top_height):
        runs = _joined_once(nodes, f"manifest-top-{level}")
        # Nodes of this tree lie at least so far from some leaf; a lone row's leaf is one of them.
        inner.append(_steps(runs, level).withColumn("height", F.lit(max(height, 1) + level)))
        nodes = runs.drop("run")
    root = nodes.select(_hex(F.col("digest")).alias("digest")).first()

    # A source of one row: its leaf is already a leaf of the tree over all sources.
    lone = leaves.where("nodes = 1").select(
        "tree", F.lit(0).alias("level"), "index", F.lit(TOP).cast("long").alias("up_tree"), F.lit(0).alias("up_level"),
        F.col("tree").alias("up_index"), F.array().cast("array<struct<left:binary,right:binary>>").alias("proof"),
        "digest", "kept", "levels",
    )
    paths = paths.unionByName(lone) if height else lone
    if inner:
        steps = inner[0]
        for more in inner[1:]:
            steps = steps.unionByName(more)
        distance = 1
        while distance <= height + top_height:
            steps = stored(steps, f"manifest-steps-{distance}")
            paths = _prolonged(paths, steps)
            distance *= 2
            steps = _prolonged(steps.where(F.col("height") >= distance), steps)
    within = F.filter("proof", lambda beside, level: level < F.col("levels"))
    leaf = _hex(F.col("digest"))
    return paths.select(
        "kept.*", leaf.alias("leaf"), folded(leaf, within).alias("subroot"),
        F.lit(root.digest if root else None).cast("string").alias("root"), "proof",
    )
