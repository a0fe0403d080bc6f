"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, divided by its quality weight, and a
source takes its documents in key order until their words reach the source's
target (Efraimidis and Spirakis). A target above the source's size first takes
every document once for each complete epoch; only the rest is selected.

The running word totals never need a source in one task: keys fall into bins
on a logarithmic scale, narrow enough to hold a bounded number of documents.
Bins are summed first, and only the order inside a bin is left to a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.corpus import read_documents, stored

WORD = r"[^\x20\x09-\x0D]+"
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}+[.,;:!?]?(?![^\x20\x09-\x0D])"
#: Documents for each step of the bins' scale; a bin holds a quarter of it at most.
BIN_ROWS = 200_000
LEAST_WEIGHT = 0.05


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_word_share(text: Column, size: Column) -> Column:
    """Quality weight: the share of words that are letters with at most one closing mark."""
    plain = F.coalesce(F.regexp_count(text, F.lit(PLAIN_WORD)), F.lit(0))
    return F.greatest(F.lit(LEAST_WEIGHT), F.when(size > 0, plain / size).otherwise(F.lit(1.0)))


def _mark(seed: int, id_column: str, source_column: str, text_column: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_column), F.col(source_column), F.col(text_column))


def source_targets(
    sources: DataFrame, weights: tuple[float, ...], share: float, most: float
) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Sources in code point order, null last, take the ``weights`` in turn. They
    divide ``share`` times all words by weight; a target stops at ``most``
    times the source's size and the excess goes to the others by weight. The
    windows here span the list of sources, not the documents.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    level = Window.orderBy("full_at", "turn")
    before = level.rowsBetween(Window.unboundedPreceding, -1)
    rest = level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    filled = (
        sources.withColumn("turn", turn)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("rate", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("open", F.col("rate") < F.col("full_at"))
        .withColumn("rate", F.min_by("rate", F.when(F.col("open"), F.struct("full_at", "turn"))).over(everything))
    )
    # Without an open source every target is at its limit.
    target = F.least("cap", F.coalesce(F.col("rate") * F.col("weight"), F.col("cap")))
    return filled.select("source", "source_size", F.greatest(target, F.lit(0.0)).alias("target"))


def mix(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    source_column: str = "source",
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, epochs, mark.

    ``taken`` counts the words the mix takes from the document, repeats
    included, and ``epochs`` how often it takes the document. The document at
    which a source meets its target is taken if that ends nearer to the
    target. The draw depends only on the seed, the id and the text, so reruns
    agree. A null text has size 0 and is never selected beyond the complete
    epochs; a null source is a source of its own. Repeated rows (equal id,
    source and text) give one row and are taken or left together. ``mark``
    identifies the row's id, source and text.
    """
    text = F.col(text_column)
    rows = documents.select(
        F.col(id_column).alias("doc_id"),
        F.col(source_column).alias("source"),
        word_count(text).alias("size"),
        plain_word_share(text, word_count(text)).alias("quality"),
        _mark(seed, id_column, source_column, text_column).alias("mark"),
    )
    draw = (F.shiftrightunsigned("mark", 11) + F.lit(0.5)) / F.lit(2.0**53)
    keyed = stored(
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("key", -F.log(draw) / F.col("quality")),
        "source-mix",
    ).withColumn("words", F.col("size") * F.col("copies"))
    steps = max(16, -(-keyed.count() // BIN_ROWS))
    binned = (
        keyed.withColumn("named", F.coalesce("source", F.lit("")))
        .withColumn("unnamed", F.col("source").isNull())
        .withColumn("bin", F.floor(F.log2("key") * steps))
    )
    same = ["named", "unnamed", "bin"]
    earlier = Window.partitionBy("named", "unnamed").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    sums = stored(binned.groupBy(*same).agg(F.sum("words").alias("bin_words")), "source-bins")
    source = F.when(~F.col("unnamed"), F.col("named")).alias("source")
    targets = source_targets(
        sums.groupBy("named", "unnamed").agg(F.sum("bin_words").alias("source_size")).select(source, "source_size"),
        weights, share, most,
    ).select(F.coalesce("source", F.lit("")).alias("named"), F.col("source").isNull().alias("unnamed"), "source_size", "target")
    before = F.coalesce(F.sum("bin_words").over(earlier), F.lit(0)).alias("words_before")
    # Stored, so that the join below deals documents by bin and not by source.
    bins = stored(sums.select(*same, before).join(targets, ["named", "unnamed"]), "source-bins")
    within = Window.partitionBy(*same).orderBy("key", "mark", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    complete = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    return (
        binned.join(bins, same)
        .withColumn("before", F.col("words_before") + F.coalesce(F.sum("words").over(within), F.lit(0)))
        .withColumn("complete", complete)
        .withColumn("left", F.col("target") - F.col("complete") * F.col("source_size"))
        .withColumn("chosen", (F.col("size") > 0) & (F.col("before") + F.col("words") / 2 <= F.col("left")))
        .withColumn("epochs", (F.col("complete") + F.col("chosen").cast("long")).cast("int"))
        .select(
            "doc_id", "size", "source_size", "target", (F.col("size") * F.col("epochs")).alias("taken"), "epochs", "mark",
        )
    )


def mixed_documents(documents: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The documents the mix takes, whole rows, repeated once for each epoch.

    The options are those of ``mix``. The columns are those of the input.
    """
    names = [options.get(f"{c}_column", d) for c, d in (("id", "doc_id"), ("source", "source"), ("text", "text"))]
    taken = mix(documents, seed=seed, **options).where("epochs > 0")
    own = taken.select(F.struct("doc_id", "mark").alias("of"), F.sequence(F.lit(1), "epochs").alias("turns"))
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    of = F.struct(F.col(names[0]).alias("doc_id"), _mark(seed, *names).alias("mark")).alias("of")
    return (
        documents.select(row, of).join(own, "of").select("row", F.explode("turns").alias("turn")).select("row.*")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    return mix(read_documents(spark, tables_dir))
