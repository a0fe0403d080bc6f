"""Removing byte strings that occur earlier in the corpus, by suffix arrays.

One suffix array over a whole corpus would not fit a task, so it is built in
parts. Every string of the least length holds an anchor: the 32 bytes whose
hash is lowest in it. Equal strings hold equal anchors at equal places. Only
anchors found more than once matter, and the bytes around these meet by anchor.
There a suffix array with its common-prefix intervals gives the maximal repeats
with all their occurrences; all but the earliest occurrence are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.corpus import by_bytes, mixed, read_documents, row_mark, stored, text_bytes
from larder.llm.repeats import passes, repeat_filter

LEAST = 100
ANCHOR = 32
#: Contexts whose suffixes are sorted at once.
SORTED_CONTEXTS = 2_000
#: Bytes whose anchors are sought at once; each takes some 60 bytes of memory meanwhile.
ANCHOR_BLOCK = 1 << 20


def anchors(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text of each anchor, and where its first and last string of ``least`` bytes start."""
    found = []
    for begin in range(0, max(len(data) - least + 1, 1), ANCHOR_BLOCK):
        end = min(begin + ANCHOR_BLOCK + least - 1, len(data))
        low, high = np.searchsorted(offsets, begin, "right") - 1, np.searchsorted(offsets, end)
        value, owner, place, first, last = _anchors_of_block(data[begin:end], np.clip(offsets[low : high + 1], begin, end) - begin, least)
        found.append((value, owner + low, place + begin, first + begin, last + begin))
    value, owner, place, first, last = map(np.concatenate, zip(*found))
    # An anchor whose strings start in two blocks was found in both.
    new = np.append(True, place[1:] != place[:-1])[: len(place)]
    return value[new], owner[new], first[new], last[np.append(new[1:], True)[: len(place)]]


def _anchors_of_block(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Hash, text and place of each anchor, and where its first and last string start."""
    value = data.astype(np.uint64) + np.uint64(1)
    for width in (1, 2, 4, 8, 16):  # hash of 2, 4, ... 32 bytes from two halves
        value = value[: max(len(value) - width, 0)] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + value[width:]
        value ^= value >> np.uint64(29)
    value = mixed(value)
    span = least - ANCHOR + 1  # places of an anchor within a string
    if len(value) < span:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4
    # The lowest hash in each span, with its place in the low bits to settle ties.
    place = np.arange(len(value), dtype=np.uint64)
    low = (value & ~np.uint64(0xFFFFFF)) | (place & np.uint64(0xFFFFFF))
    width, best = 1, low
    while 2 * width <= span:
        best = np.minimum(best[: len(best) - width], best[width:])
        width *= 2
    n = len(value) - span + 1
    best = np.minimum(best[:n], best[span - width : span - width + n])
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = owner[:n] == owner[least - 1 : least - 1 + n]
    start = np.arange(n, dtype=np.int64)[whole]
    chosen = start + ((best[whole] - start.astype(np.uint64)) & np.uint64(0xFFFFFF)).astype(np.int64)
    if not len(chosen):
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    last = np.append(first[1:], len(chosen)) - 1
    return value[chosen[first]], owner[chosen[first]], chosen[first], start[first], start[last]


def maximal_repeats(suffixes: np.ndarray, lengths: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and members of every maximal repeat among some suffixes.

    ``suffixes`` holds one suffix in each row, padded; ``lengths`` their true
    lengths and ``before`` the byte in front of each, a different negative
    number where there is none. The stack holds the open intervals of the
    common-prefix array; an interval whose members differ in the byte before
    them cannot be extended to the left.
    """
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{suffixes.shape[1]}").ravel(), kind="stable")
    rows, size = suffixes[order], lengths[order]
    unequal = rows[1:] != rows[:-1]
    common = np.where(unequal.any(axis=1), unequal.argmax(axis=1), rows.shape[1])
    common = np.minimum(common, np.minimum(size[1:], size[:-1]))
    left = before[order]
    changes = np.concatenate([[0], np.cumsum(left[1:] != left[:-1])])
    near = common >= least
    edge = np.diff(np.concatenate([[0], near.astype(np.int8), [0]]))
    for low, high in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
        if changes[high] == changes[low]:
            continue
        stack: list[tuple[int, int]] = []
        for i in range(low, high + 1):
            now, start = (int(common[i]) if i < high else 0), i
            while stack and stack[-1][0] > now:
                length, start = stack.pop()
                if changes[i] > changes[start]:
                    yield length, order[start : i + 1]
            if now and (not stack or stack[-1][0] < now):
                stack.append((now, start))


def _repeats_of_contexts(contexts: list[bytes], documents: np.ndarray, begins: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(document, start, end) of each repeat of which there is an earlier occurrence.

    Contexts of one document may overlap; ``begins`` tells where they start in it.
    """
    width = max(map(len, contexts))
    lengths = np.array([len(c) for c in contexts])
    table = np.zeros((len(contexts), 2 * width), np.uint8)
    for row, context in enumerate(contexts):
        # 0 pads a row; as UTF-8 has no byte 255, that stands for a 0 in the text.
        table[row, : len(context)] = np.frombuffer(context.replace(b"\0", b"\xff"), np.uint8)
    starts = np.arange(width - least + 1)
    own, start = np.nonzero(starts[None, :] + least <= lengths[:, None])
    suffixes = np.lib.stride_tricks.sliding_window_view(table, width, axis=1)[own, start]
    before = np.where(start > 0, table[own, np.maximum(start - 1, 0)].astype(np.int64), -1 - own)
    place = begins[own] + start
    for length, members in maximal_repeats(suffixes, lengths[own] - start, before, least):
        document, at = documents[own[members]], place[members]
        first = np.lexsort((at, document))[0]
        for k in np.flatnonzero((document != document[first]) | (at != at[first])):
            yield int(document[k]), int(at[k]), int(at[k]) + length


def remove_earlier_bytes(
    documents: DataFrame, least: int = LEAST, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_bytes, spans, kept.

    ``spans`` are the maximal runs of removed bytes (start, end) and ``kept``
    the bytes left over. A byte goes if it lies in a string of ``least`` bytes
    that also starts earlier: in a document with a smaller id, or further to
    the front of the same one. Texts are judged as given; a null is an empty
    text. Different texts that share an integer id follow each other in a fixed
    order. Of equal rows one is judged like any other; the rest repeat it.
    Documents without an id are left alone.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), row_mark(id_column, text_column).alias("mark")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    named = texts.where("doc_id IS NOT NULL").where(F.octet_length("text") >= least)
    span = least - ANCHOR

    def anchored(batch: pa.RecordBatch):
        values, *_ = anchors(*text_bytes(batch.column("text")), least)
        return values, np.ones(len(values), bool)

    expected = 2 * size // span
    repeated = documents.sparkSession.sparkContext.broadcast(repeat_filter(named, anchored, expected))
    parts = max(1, -(-expected // 200_000))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "text", 4 << 20):
                data, offsets = text_bytes(batch.column("text"))
                values, owner, first, last = anchors(data, offsets, least)
                ids, raw = list(zip(batch.column("doc_id").to_pylist(), batch.column("mark").to_pylist())), data.tobytes()
                seen: dict[tuple[int, bytes], tuple] = {}
                out = []
                hit = np.flatnonzero(passes(repeated.value, values))
                part = (values[hit] % np.uint64(parts)).tolist()
                begin = (first[hit] - offsets[owner[hit]]).tolist()
                for number, value, document, at, start, end in zip(
                    part, values[hit].view(np.int64).tolist(), map(ids.__getitem__, owner[hit].tolist()), begin, first[hit].tolist(), (last[hit] + least).tolist()
                ):
                    entry = (number, value, document, at, raw[start:end])
                    key = (value, entry[4])
                    other = seen.get(key)
                    if other is None:
                        seen[key] = entry
                    else:  # of equal contexts only the earliest is compared further
                        early, late = (entry, other) if entry[2:4] < other[2:4] else (other, entry)
                        seen[key] = early
                        if early[2:4] == late[2:4]:  # an equal row
                            continue
                        out.append((late[2][0] % parts, None, late[2], late[3], late[4][:0], late[3] + len(late[4])))
                out += [(*e, e[3] + len(e[4])) for e in seen.values()]
                part, anchor, documents, *others = list(zip(*out)) or [()] * 6
                columns = (part, anchor, *(zip(*documents) if documents else ((), ())), *others)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                names = ["part", "anchor", "doc_id", "mark", "start", "context", "end"]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=names)

    def compare(group: pa.Table) -> pa.Table:
        # Documents are numbered in their order.
        named = list(zip(group.column("doc_id").to_pylist(), group.column("mark").to_pylist()))
        ordered = sorted(set(named))
        number = {document: k for k, document in enumerate(ordered)}
        rows = list(zip(
            group.column("anchor").to_pylist(), map(number.__getitem__, named), *[group.column(c).to_pylist() for c in ("start", "end", "context")]
        ))
        covered = [r[1:4] for r in rows if r[0] is None]
        rows = sorted((r for r in rows if r[0] is not None), key=lambda r: r[:3])
        waiting: list[tuple] = []

        def settle() -> None:
            if waiting:
                _, ids, starts, _, texts_around = zip(*waiting)
                covered.extend(_repeats_of_contexts(texts_around, np.array(ids), np.array(starts), least))
                waiting.clear()

        at = 0
        while at < len(rows):
            end, distinct = at, {}
            while end < len(rows) and rows[end][0] == rows[at][0]:
                first = distinct.setdefault(rows[end][4], rows[end])
                if first[1:3] != rows[end][1:3]:
                    covered.append(rows[end][1:4])
                end += 1
            if len(distinct) > 1:
                if len(waiting) + len(distinct) > SORTED_CONTEXTS:
                    settle()
                waiting.extend(distinct.values())
            at = end
        settle()
        numbers, starts, ends = zip(*covered) if covered else ((), (), ())
        ids, marks = zip(*map(ordered.__getitem__, numbers)) if covered else ((), ())
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "mark": pa.array(marks, pa.int64()), "start": pa.array(starts, pa.int64()), "end": pa.array(ends, pa.int64())})

    found = (
        named.mapInArrow(contexts, "part int, anchor long, doc_id long, mark long, start long, context binary, end long")
        .groupBy("part").applyInArrow(compare, "doc_id long, mark long, start long, end long")
        .where(F.col("end") - F.col("start") >= least)
        .groupBy("doc_id", "mark").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("covered"))
    )
    covered = stored(found, "repeated-bytes")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "text"):
                sizes, spans, kept = [], [], []
                for text, runs in zip(batch.column("text").to_pylist(), batch.column("covered").to_pylist()):
                    raw, merged = (text or "").encode(), []
                    for run in runs or ():
                        if merged and run["start"] <= merged[-1]["end"]:
                            merged[-1]["end"] = max(merged[-1]["end"], run["end"])
                        else:
                            merged.append(run)
                    edges = [0, *[e for run in merged for e in (run["start"], run["end"])], len(raw)]
                    sizes.append(len(raw))
                    spans.append(merged)
                    kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "spans", "kept"],
                )

    rows = texts.groupBy("doc_id", "mark").agg(F.first("text").alias("text"), F.count("*").alias("copies")).join(covered, ["doc_id", "mark"], "left")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.octet_length("text").cast("long").alias("end")))
    repeats_another = (F.col("copy") > 1) & F.col("doc_id").isNotNull() & (F.octet_length("text") >= least)
    copies = rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return copies.select("doc_id", "text", F.when(repeats_another, whole).otherwise(F.col("covered")).alias("covered")).mapInArrow(
        remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    return remove_earlier_bytes(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
