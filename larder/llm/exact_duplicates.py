"""Exact duplicates: documents whose texts are equal after lower-casing A-Z.

Rows are grouped by a 128-bit digest of the normalised text together with the
text itself, so the aggregate compares the bytes inside a digest's group and
a digest collision cannot merge two texts. Copies are combined in each map
task before the shuffle: a text that makes up a third of the corpus costs one
row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.corpus import lower_ascii, read_documents

SMALLEST, LARGEST = "smallest", "largest"


def _normal(text_column: str) -> Column:
    return lower_ascii(F.coalesce(F.col(text_column), F.lit("")))


def duplicate_groups(
    documents: DataFrame, keep: str = SMALLEST, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest (or largest) id of the documents with an equal
    text. A null text counts as empty. Rows with a null id take part; they are
    kept only when their group has no id at all. Repeated rows with the kept
    id are all marked kept; ``drop_duplicates`` leaves one of them. Other
    columns are ignored, whatever their names.
    """
    pick = {SMALLEST: F.min, LARGEST: F.max}[keep]
    texts = documents.select(F.col(id_column).alias("doc_id"), _normal(text_column).alias("normal"))
    digests = (F.md5(F.col("normal").cast("binary")), F.sha2(F.col("normal").cast("binary"), 256))
    groups = (
        texts.withColumn("digest", digests[0])
        .groupBy("digest", "normal")
        .agg(F.count("*").alias("group_size"), pick("doc_id").alias("keep_id"))
        .select("digest", digests[1].alias("text_sha256"), "group_size", "keep_id")
    )
    members = texts.select("doc_id", digests[0].alias("digest"), digests[1].alias("text_sha256"))
    return members.join(groups, ["digest", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(
    documents: DataFrame, keep: str = SMALLEST, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents, whole rows, with exactly one row left for each text.

    The row with the smallest (or largest) id stays; rows without an id stay
    only where no other row has the text. The columns are those of the input.
    """
    pick = {SMALLEST: F.min_by, LARGEST: F.max_by}[keep]
    unknown = F.col(id_column).isNull()
    rank = F.struct(unknown if keep == SMALLEST else ~unknown, F.col(id_column), F.col(text_column))
    normal = _normal(text_column)
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    kept = documents.groupBy(F.md5(normal.cast("binary")), normal).agg(pick(row, rank).alias("row"))
    return kept.select("row.*")


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document with the largest id among those with an equal text."""
    return duplicate_groups(read_documents(spark, tables_dir), keep=LARGEST)


DOCUMENT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(normal) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY normal)
"""
