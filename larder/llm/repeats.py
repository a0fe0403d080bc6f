"""Finding values that occur more than once among all documents.

A task turns its texts into 64-bit values, keeps one of each and deals them
out by value as packed arrays. What a text column holds millions of times thus
reaches the task in charge at most once for each few megabytes of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.corpus import by_bytes

#: Values that one task compares at once.
GROUP_VALUES = 4_000_000
#: Bits of the filter that a sweep over the corpus gives; its size never grows.
FILTER_BITS = 26


def _list(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _parts(values: np.ndarray, parts: int) -> np.ndarray:
    return ((values >> np.uint64(33)) % np.uint64(parts)).astype(np.int32)


def _runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys starts, with the length at the end."""
    change = np.zeros(max(len(sorted_keys[0]) - 1, 0), bool)
    for key in sorted_keys:
        change |= key[1:] != key[:-1]
    return np.concatenate([[0], np.flatnonzero(change) + 1, [len(sorted_keys[0])]]) if len(sorted_keys[0]) else np.zeros(1, np.int64)


def bits_of(values: np.ndarray) -> np.ndarray:
    """The place of each value in the filter."""
    return (values & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)


def collect_filter(places: DataFrame) -> np.ndarray:
    """A packed filter with a true at each of the places in the column ``bit``."""
    number = F.col("bit") + 1  # Spark's bitmaps count from 1
    pieces = places.groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    out = np.zeros(1 << FILTER_BITS, bool)
    for row in pieces.collect():  # no more than the filter's size, 8 MB
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        start = (row.bucket - 1) * len(bits)
        out[start : start + len(bits)] = bits
    return np.packbits(out)


def repeat_filter(texts: DataFrame, values_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], expected: int) -> np.ndarray:
    """A filter that has a true at the place of every value that occurs twice.

    ``values_of`` gives the values of a batch and whether each is a reference;
    one occurrence at least must be. Other values may share a place, so what
    passes is a candidate and needs an exact look. ``expected`` is the number
    of values in all.
    """
    parts = max(1, -(-expected // GROUP_VALUES))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "text"):
                values, reference = values_of(batch)
                part = _parts(values, parts)
                # 31 bits of the value, then 1 for a reference; within a part they stand for the value.
                code = (values.astype(np.uint32) << np.uint32(1)) | reference.astype(np.uint32)
                order = np.lexsort((code, part))
                code, part = code[order], part[order]
                cuts = _runs(part, code >> np.uint32(1))
                several = np.diff(cuts) > 1
                # The last of a run is a reference if any is. Twice in the task settles it.
                kept, settled = cuts[1:] - 1, several & ((code[cuts[1:] - 1] & np.uint32(1)) == 1)
                for low, high in zip(*(lambda c: (c[:-1], c[1:]))(_runs(part[kept]))):
                    pick, done = kept[low:high], settled[low:high]
                    twice = np.sort(np.concatenate([code[pick], code[pick[done | several[low:high]]]]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part[pick[0]]], pa.int32()), _list(twice.view(np.int32))], names=["part", "codes"]
                    )

    def compare(group: pa.Table) -> pa.Table:
        codes = np.sort(np.concatenate([np.asarray(c.values).view(np.uint32) for c in group.column("codes")]))
        cuts = _runs(codes >> np.uint32(1))
        found = codes[cuts[1:] - 1][(np.diff(cuts) > 1) & ((codes[cuts[1:] - 1] & np.uint32(1)) == 1)]
        return pa.table({"bit": pa.array(np.unique(bits_of((found >> np.uint32(1)).astype(np.uint64))))})

    found = texts.select("text").mapInArrow(send, "part int, codes array<int>").groupBy("part").applyInArrow(compare, "bit long")
    return collect_filter(found)


def passes(packed: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values the filter lets through."""
    bit = bits_of(values & np.uint64(0x7FFFFFFF))
    return (packed[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1


def repeated_places(
    texts: DataFrame, values_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]], expected: int
) -> DataFrame:
    """(doc_id, mark, place): for each text an array of the places whose value occurs at least twice.

    ``texts`` has doc_id, mark and text. ``values_of`` gives the values of a
    batch of them, the row of each, ascending, and its place in the text.
    The answers go back by slice of the input, so a text has one row however
    many tasks compared its values; only equal rows can have several.
    """
    parts = max(1, -(-expected // (GROUP_VALUES // 2)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "text"):
                values, owner, place = values_of(batch)
                ids, marks = batch.column("doc_id").to_numpy(), batch.column("mark").to_numpy()
                slice_key = int(np.sum(marks, dtype=np.int64))
                order = np.argsort(values, kind="stable")
                cuts = _runs(values[order])
                first = np.zeros(len(values), bool)
                first[order[cuts[:-1]]] = True
                several = np.zeros(len(values), bool)
                several[order] = np.repeat(np.diff(cuts) > 1, np.diff(cuts))
                # One of each value asks the others. What repeats within the task is known already.
                chosen = np.flatnonzero(first)
                part = _parts(values[chosen], parts)
                chosen, part = chosen[np.argsort(part, kind="stable")], np.sort(part)
                cuts = _runs(part)
                groups = [(int(part[a]), False, chosen[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
                known = np.flatnonzero(several)
                if len(known):
                    groups.append((slice_key % parts, True, known))
                for number, settled, group in groups:
                    runs = _runs(owner[group])
                    codes = values[group[:0]] if settled else values[group]
                    # A value that repeats here must count as two for the other tasks.
                    rows = owner[group[runs[:-1]]]
                    double = np.zeros(0, bool) if settled else several[group]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([number], pa.int32()), pa.array([slice_key], pa.int64()),
                            _list(ids[rows].astype(np.int64)), _list(marks[rows]),
                            _list(np.diff(runs).astype(np.int32)), _list(place[group].astype(np.int32)),
                            _list(codes.view(np.int64)), _list(codes[double].view(np.int64)),
                        ],
                        names=["part", "slice", "documents", "marks", "counts", "places", "codes", "again"],
                    )

    def compare(group: pa.Table) -> pa.Table:
        column = lambda name: [np.asarray(x.values) for x in group.column(name)]
        codes = column("codes")
        everything = np.sort(np.concatenate([*codes, *column("again")]))
        cuts = _runs(everything)
        found = everything[cuts[:-1]][np.diff(cuts) > 1]
        answers = []
        for code, key, ids, marks, counts, place in zip(
            codes, group.column("slice").to_pylist(), column("documents"), column("marks"), column("counts"), column("places")
        ):
            row = np.repeat(np.arange(len(ids)), counts)
            if len(code):
                at = np.minimum(np.searchsorted(found, code), max(len(found) - 1, 0))
                hit = found[at] == code if len(found) else np.zeros(len(code), bool)
                row, place = row[hit], place[hit]
            if len(row):
                counts = np.bincount(row, minlength=len(ids))
                used = counts > 0
                answers.append((key, ids[used], marks[used], counts[used].astype(np.int32), place))
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*answers) if answers else [()] * 5, kinds)], names=names)

    def gather(group: pa.Table) -> pa.Table:
        ids, marks, counts, place = (np.concatenate([np.asarray(x.values) for x in group.column(n)]) for n in names[1:])
        _, text = np.unique(np.rec.fromarrays([ids, marks]), return_inverse=True)
        first = np.zeros(text.max() + 1, np.int64)
        first[text] = np.arange(len(text))
        owner = np.repeat(text, counts)
        order = np.lexsort((place, owner))
        cuts = _runs(owner[order])
        lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(place[order].astype(np.int32)))
        return pa.table({"doc_id": pa.array(ids[first]), "mark": pa.array(marks[first]), "place": lists})

    names = ["slice", "documents", "marks", "counts", "places"]
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]
    answer = "slice long, documents array<long>, marks array<long>, counts array<int>, places array<int>"
    messages = texts.select("doc_id", "mark", "text").mapInArrow(send, f"part int, {answer}, codes array<long>, again array<long>")
    return (
        messages.groupBy("part").applyInArrow(compare, answer)
        .groupBy("slice").applyInArrow(gather, "doc_id long, mark long, place array<int>")
    )
