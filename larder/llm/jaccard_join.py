"""Near duplicates: an exact set-similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
the threshold. Shingles are ordered rarest first, and a document is indexed by
a prefix of its set. A pair that links must share a shingle within the
prefixes; if each prefix is longer by k - 1 shingles, it must share k. Every
document gets the k that makes its estimated cost least: the entries read for
the prefix plus the candidates left to verify.

Documents with equal sets count as one from the start. Candidates are tried
in two steps, so that a large group of near copies does not produce all of
its pairs: first the documents of an index entry against one centre, where
they have much in common, then, across the components found so far, whatever
pairs remain. Documents near the same centre are not paired by what they have
in common, which is nearly everything, but by the changes from the centre that
they share: two that link without the centre's help must share some.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.repeats import FILTER_BITS, collect_filter, passes
from larder.llm.corpus import by_bytes, mixed, read_documents, rolling, spare_name, stored, words_of

WIDTH = 5
PERCENT = 80
#: A shingle counts as frequent from this share of the documents on. As each
#: document has its shingles once, the frequent ones number at most the mean
#: set size divided by this share, whatever the size of the corpus.
FREQUENT_SHARE = 0.0005
MOST_MATCHES = 8
#: Cost of verifying a candidate, which moves two whole sets, in index entries read.
VERIFY_COST = 200.0
#: Text bytes cut into shingles at once, which bounds a task's memory.
SLICE_BYTES = 1 << 20
#: Share of its indexed shingles that a document has in common with a centre worth trying first.
CENTRE_SHARE = 0.25


def _mark(id_column: str, text_column: str) -> Column:
    return F.xxhash64(F.col(id_column).cast("long"), F.col(text_column))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z folded to lower case.

    A text with fewer words than ``width`` has its whole word sequence as one
    shingle; one without words, or null, has an empty set.
    """
    sets = []
    for part in by_bytes(pa.record_batch([texts], names=["text"]), "text", SLICE_BYTES):
        words = words_of(part.column("text"), lower=True)
        hashes = words.hashes()
        runs = rolling(hashes, width)
        for start, end in zip(words.bounds[:-1], words.bounds[1:]):
            if end - start >= width:
                sets.append(np.unique(runs[start : end - width + 1]))
            elif end > start:
                sets.append(mixed(rolling(hashes[start:end], int(end - start)) + np.uint64(end - start)))
            else:
                sets.append(np.zeros(0, np.uint64))
    return sets


def frequent_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and document counts of the shingles that many documents share.

    A task reports the shingles frequent among its own documents, so the
    counts are estimates. They only order the prefixes and price them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "text"):
                sets = shingle_sets(batch.column("text"), width)
                shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
                many = counts >= max(2.0, FREQUENT_SHARE / 2 * len(sets))
                yield pa.RecordBatch.from_pydict(
                    {"shingle": pa.array(shingles[many].view(np.int64)), "documents": pa.array(counts[many].astype(np.int64))}
                )

    found = texts.select("text").mapInArrow(run, "shingle long, documents long")
    least = max(2.0, FREQUENT_SHARE * texts.count())
    rows = found.groupBy("shingle").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least).toArrow()
    shingles = rows.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows.column("documents").to_numpy()[order]


def choose_prefix(shingles: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles to index and how many of them a partner must share.

    ``frequency`` estimates how many documents hold each shingle.
    """
    n = len(shingles)
    needed = -(-percent * n // 100)
    order = np.lexsort((shingles, frequency))
    cost = np.cumsum(frequency[order])
    matches = np.arange(1, min(MOST_MATCHES, needed) + 1)
    entries = cost[n - needed + matches - 1]
    k = int(matches[np.argmin(entries + VERIFY_COST * entries / matches)])
    return shingles[order[: n - needed + k]], k


def set_profiles(documents: DataFrame, width: int, percent: int, text_column: str = "text") -> DataFrame:
    """One row for each row: doc_id, mark, set_size, set_key, prefix, matches.

    Equal sets have equal keys; the key of an empty set is null.
    """
    frequent = documents.sparkSession.sparkContext.broadcast(
        frequent_shingles(documents.select(F.col(text_column).alias("text")), width)
    )
    # With fewer shingles than this, no different set can be similar enough.
    least = next(n for n in range(1, 102) if 100 * n >= percent * (n + 1)) if percent < 100 else 1 << 62

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        for whole in batches:
            for batch in by_bytes(whole, "judged", SLICE_BYTES):
                keys, prefixes, matches = [], [], []
                sets = shingle_sets(batch.column("judged"), width)
                for s in sets:
                    keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                    if len(s) < least:
                        prefixes.append(None)
                        matches.append(None)
                        continue
                    frequency = np.ones(len(s))
                    if len(known):
                        at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                        frequency = np.where(known[at] == s, counts[at], 1.0)
                    prefix, k = choose_prefix(s, frequency, percent)
                    prefixes.append(prefix.view(np.int64))
                    matches.append(k)
                added = [
                    pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                    pa.array(prefixes, pa.list_(pa.int64())), pa.array(matches, pa.int32()),
                ]
                names = [*batch.schema.names[:-1], "set_size", "set_key", "prefix", "matches"]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names=names)

    wanted = documents.select("doc_id", "mark", F.col(text_column).alias("judged"))
    return wanted.mapInArrow(run, "doc_id long, mark long, set_size long, set_key binary, prefix array<long>, matches int")


def _compared(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The pairs (a, b) of nodes with the exact sizes of their sets' overlap and union.

    ``n`` is the size of b's set, and ``changed`` holds the shingles that only
    one of the two has, or null if they have less than half in common.

    A filter of fixed size picks the texts to take sets from, so that the other
    texts are not moved; the few that it lets through by chance fall out of the join.
    """
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    bit = F.pmod(F.xxhash64("node"), F.lit(1 << FILTER_BITS)).alias("bit")
    wanted = texts.sparkSession.sparkContext.broadcast(collect_filter(nodes.select(bit)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in by_bytes(whole, "text", SLICE_BYTES):
                batch = part.filter(pa.array(passes(wanted.value, part.column("bit").to_numpy().view(np.uint64))))
                sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), width)]
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])

    named = texts.where("node IS NOT NULL").select("node", "text", bit)
    sets = stored(named.mapInArrow(run, "node long, shingles array<long>"), "shingle-sets")
    shared = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
        .select("a", "b", "left", "right", F.size("right").alias("n"), shared.alias("shared"), (F.size("left") + F.size("right")).alias("sizes"))
        .select("a", "b", "n", "shared", (F.col("sizes") - F.col("shared")).alias("together"), F.when(
            F.expr("3 * shared >= sizes"), F.concat(F.array_except("left", "right"), F.array_except("right", "left"))
        ).alias("changed"))
    )


def _near_centres(measured: DataFrame) -> DataFrame:
    """(node, centre): the centre nearest to which a document is looked at, if it has one.

    Of several it is the one that most others were compared with. Documents
    whose id stands for several texts have none.
    """
    near = measured.groupBy("a", "b").agg(F.count("*").alias("texts"), F.first(F.col("changed").isNotNull()).alias("near")).where("texts = 1 AND near")
    fame = near.groupBy("a").agg(F.count("*").alias("fame"))
    return near.join(fame, "a").groupBy(F.col("b").alias("node")).agg(F.max_by("a", F.struct("fame", "a")).alias("centre"))


def _pairs_by_changes(measured: DataFrame, centres: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that may link among the documents of one centre, across components.

    With d changes each from the centre, sets of sizes n and m link only if
    they share at least (d + d' - r * (n + m)) / 2 changes, r being
    (100 - percent) / (100 + percent). One of them at least does not link to
    the centre, so it has more than r * (n + centre's size) changes. These
    bounds make a prefix of each document's changes, rarest first, enough.
    """
    ratio = (100 - percent) / (100 + percent)
    spread = (100 - percent) / percent
    around = measured.join(centres.select(F.col("centre").alias("a"), F.col("node").alias("b")), ["a", "b"]).select(
        F.col("a").alias("centre"), F.col("b").alias("node"), "n", F.size("changed").alias("changes"), "changed",
        F.when(F.expr(f"100 * shared >= {percent} * together"), (F.size("changed") + ratio * (F.col("shared") + F.col("together") - 2 * F.col("n"))) / 2)
        .otherwise(0.0).alias("half"),
    )
    single = around.select("centre", "node", "n", "changes", "half", F.explode("changed").alias("change"))
    holders = single.groupBy("centre", "change").agg(F.count("*").alias("holders"))
    ordered = single.join(holders, ["centre", "change"]).groupBy("centre", "node", "n", "changes", "half").agg(
        F.sort_array(F.collect_list(F.struct("holders", "change"))).alias("ordered")
    ).join(components, "node", "left")

    def prefix(slack: float) -> DataFrame:
        least = F.greatest(F.lit(1), F.ceil(F.greatest(F.col("changes") - slack * F.col("n"), "half") - 1e-6)).cast("int")
        length = F.greatest(F.lit(0), F.col("changes") - least + 1)
        return ordered.select(
            "centre", "node", "n", "changes", F.coalesce("component", "node").alias("component"), F.explode(F.slice("ordered", F.lit(1), length)).alias("entry")
        ).where("entry.holders > 1").select("centre", "node", "n", "changes", "component", F.col("entry.change").alias("change"))

    more = prefix(spread).select("centre", "change", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "changes", "component")])
    return (
        prefix(spread / 2).join(more, ["centre", "change"])
        .where("component <> other_component AND (changes < other_changes OR changes = other_changes AND node < other_node)")
        .where(f"100 * least(n, other_n) >= {percent} * greatest(n, other_n)")
        .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()
    )


def near_duplicate_groups(
    documents: DataFrame, width: int = WIDTH, percent: int = PERCENT, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id, mark, set_size, set_key, component_id.

    ``component_id`` is the smallest id that links lead to. A document without
    words links with nothing and is its own component. Ids are integers; a
    document without an id joins the component of an equal set and otherwise
    has none. Rows that repeat an id are one document, linked through any of
    its texts. ``mark`` identifies the row's id and text.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
        _mark(id_column, text_column).alias("mark"),
    )
    profiles = stored(set_profiles(texts, width, percent), "set-profiles")
    classes = stored(
        profiles.where("set_key IS NOT NULL").groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.min("set_size").alias("n"), F.first("prefix").alias("prefix"), F.first("matches").alias("matches")),
        "set-classes",
    )
    entries = classes.where("node IS NOT NULL AND prefix IS NOT NULL").select("node", "n", "matches", F.size("prefix").alias("indexed"), F.explode("prefix").alias("shingle"))
    several = entries.groupBy("shingle").agg(F.count("*").alias("nodes"), F.min("matches").alias("asked")).where("nodes > 1").select("shingle", "asked")
    met = stored(entries.join(several, "shingle"), "shingle-index")
    # A document whose prefix meets others in fewer shingles than any of them asks for links with none.
    able = met.groupBy("node").agg(F.count("*").alias("met"), F.min("asked").alias("asked")).where("met >= asked").select("node")
    index = stored(met.drop("asked").join(able, "node"), "linkable-index")
    # The centre of an entry is the document with the fewest shingles of its own.
    common = index.groupBy("node").agg((F.count("*") / F.min("indexed")).alias("common"))
    heads = index.join(common, "node").groupBy("shingle").agg(
        F.max_by(F.struct("node", "n"), F.struct(F.col("common"), -F.col("node"))).alias("head")
    )

    close = "100 * least(n, other_n) >= {0} * greatest(n, other_n)".format(percent)
    tried = stored(
        index.join(heads, "shingle").select("node", "n", "indexed", F.col("head.node").alias("other"), F.col("head.n").alias("other_n"))
        .where("node <> other").where(close)
        .groupBy(F.col("other").alias("a"), F.col("node").alias("b")).agg(F.count("*").alias("shared"), F.first("indexed").alias("indexed"))
        .where(F.col("shared") >= CENTRE_SHARE * F.col("indexed")).select("a", "b"),
        "centre-pairs",
    )
    nodes = texts.withColumnRenamed("doc_id", "node")
    similar = f"100 * shared >= {percent} * together"
    measured = stored(_compared(tried, nodes, width), "centre-distances")
    links = measured.where(similar).select("a", "b")
    found = connected_components(links)

    # Pairs not yet tried lie across components. In each index entry the
    # largest component stays on one side, the documents outside it on the other.
    # Documents of the same centre are paired by their changes from it instead.
    centres = stored(_near_centres(measured), "near-centres")
    placed = index.join(found, "node", "left").join(centres, "node", "left").select(
        F.coalesce("centre", "node").alias("centre"), "shingle", "node", "n", "matches",
        (F.col("n") - F.col("indexed")).alias("unseen"), F.coalesce("component", "node").alias("component"),
    )
    sizes = placed.groupBy("shingle", "component").agg(F.count("*").alias("members"))
    mixed_entries = sizes.groupBy("shingle").agg(
        F.max_by("component", F.struct("members", "component")).alias("largest"), F.count("*").alias("parts")
    ).where("parts > 1")
    placed = stored(placed.join(mixed_entries.select("shingle", "largest"), "shingle"), "open-entries")
    outside = placed.where("component <> largest")
    others = placed.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "matches", "unseen", "component", "centre")], (F.col("component") == F.col("largest")).alias("main"))
    rest = (
        outside.join(others, "shingle")
        .where("component <> other_component AND (main OR node < other_node)").where(close)
        .where("centre <> other_centre")
        .groupBy(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
        .agg(
            F.count("*").alias("shared"), F.first(F.least("matches", "other_matches")).alias("matches"),
            F.first(F.greatest("unseen", "other_unseen")).alias("unseen"), F.first(F.col("n") + F.col("other_n")).alias("sizes"),
        )
        # What the prefixes do not show can add at most the unseen shingles.
        .where("shared >= matches").where(f"{100 + percent} * (shared + unseen) >= {percent} * sizes").select("a", "b")
        .unionByName(_pairs_by_changes(measured, centres, found, percent))
        .join(tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    )
    more = _compared(stored(rest, "open-pairs"), nodes, width).where(similar).select("a", "b")
    # The components stand for the links that made them.
    known = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(known.unionByName(more))
    placed_classes = classes.join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    return (
        profiles.select("doc_id", "mark", "set_size", "set_key").join(placed_classes, "set_key", "left")
        .select("doc_id", "mark", "set_size", "set_key", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = WIDTH, percent: int = PERCENT, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents, whole rows, with one row left of each group of near duplicates.

    The row with the smallest id stays. Documents without words are grouped
    only with rows of the same id. The columns are those of the input.
    """
    groups = near_duplicate_groups(documents, width, percent, id_column, text_column)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "mark")
    # Only documents without an id can lack a component; equal sets then make the group.
    alone = F.when(F.col("component_id").isNull(), F.col("set_key"))
    stay = groups.groupBy("component_id", alone).agg(F.min_by("mark", order).alias("mark")).select("mark")
    mark = spare_name(documents.columns, "mark")
    rows = documents.withColumn(mark, _mark(id_column, text_column))
    return rows.join(stay.withColumnRenamed("mark", mark), mark, "left_semi").dropDuplicates([mark]).drop(mark)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(read_documents(spark, tables_dir), width=3, percent=90).select(
        "doc_id", F.col("set_size").alias("n_shingles"), "component_id"
    )
