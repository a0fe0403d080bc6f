"""Removing passages of words that also occur elsewhere in the corpus.

A passage counts from ``window`` words on. Each document is cut into blocks of
half a window, so every window holds a whole block. These blocks, which do not
overlap, are the index; all rolling runs of the same length are looked up in
it. Around the hits, whole windows are compared, and the union of those that
repeat gives the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.corpus import by_bytes, read_documents, rolling, row_mark, stored, words_of
from larder.llm.repeats import passes, repeat_filter, repeated_places

WINDOW = 50


def _runs(words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, their texts and places in the text."""
    runs = rolling(words.hashes(), width)
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    inside = owner[: len(runs)] == owner[width - 1 :] if len(runs) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    return runs[at], owner[at], at - words.bounds[owner[at]]


def _covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie within ``width`` after one of the starts."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, n), -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_text.

    Every word covered by a run of ``window`` words that also starts at any
    other place goes, judged on the texts as given. Words are separated by the
    ASCII white space and compared unchanged; the kept ones are joined by one
    space. A null text has no words. Ids are integers or null; rows that share
    an id, and equal rows, count as other places for each other.
    """
    width = (window + 1) // 2
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), row_mark(id_column, text_column).alias("mark")
    ).withColumn("number", F.coalesce("doc_id", F.lit(0)))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    named = texts.where("text IS NOT NULL").select(F.col("number").alias("doc_id"), "mark", "text")

    def blocks(batch: pa.RecordBatch):
        values, _, place = _runs(words_of(batch.column("text")), width)
        return values, place % width == 0

    hits = documents.sparkSession.sparkContext.broadcast(repeat_filter(named, blocks, size // 6))

    def windows(batch: pa.RecordBatch):
        words = words_of(batch.column("text"))
        values, owner, place = _runs(words, width)
        found = (words.bounds[owner] + place)[passes(hits.value, values)]
        # A window that repeats holds a hit in the first half of its places.
        before = np.concatenate([[0], np.cumsum(np.bincount(found, minlength=int(words.bounds[-1])))])
        values, owner, place = _runs(words, window)
        at = words.bounds[owner] + place
        likely = before[at + window - width + 1] > before[at]
        return values[likely], owner[likely], place[likely]

    repeats = stored(
        repeated_places(named, windows, size // 12).groupBy(F.col("doc_id").alias("number"), "mark")
        .agg(F.flatten(F.collect_set("place")).alias("starts")),
        "repeated-windows",
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "text"):
                words = words_of(batch.column("text"))
                starts, removed, kept = batch.column("starts"), [], []
                for row, text in enumerate(batch.column("text").to_pylist()):
                    own = (text or "").encode().split()
                    gone = 0
                    if starts[row].is_valid:
                        covered = _covered(np.asarray(starts[row].values, np.int64), window, len(own))
                        gone = int(covered.sum())
                        own = [own[i] for i in np.flatnonzero(~covered)]
                    removed.append(gone)
                    kept.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(removed, pa.int64()),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "kept_text"],
                )

    return texts.join(repeats, ["number", "mark"], "left").select("doc_id", "text", "starts").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its runs of 35 words that occur elsewhere."""
    return remove_repeated_passages(read_documents(spark, tables_dir), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
