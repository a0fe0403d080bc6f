"""Byte-level BPE encoding and decoding by a given table of merge ranks.

A text is split by a pattern and every piece is merged on its own. Merging
keeps the piece as a linked list. A queue holds, for each rank, the positions
whose pair has that rank; two levels of bitmaps mark the ranks in use, so the
next merge is found by a find-first-set on each level. An entry whose pair has
changed meanwhile is skipped when it is drawn. A piece of n bytes takes about
n log n steps, so very long pieces (a text without spaces) stay cheap. The
different short pieces of many texts share one list and one queue; a draw then
merges a pair in each of the pieces that wait for its rank.

Token ids are stored as binary: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.corpus import by_bytes, read_documents, text_bytes

#: The split pattern of the vocabulary; white space is that of Unicode.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Bytes up to which a piece shares a queue with others.
SHORT_PIECE = 64
#: Text bytes encoded at once.
SLICE_BYTES = 4 << 20
#: Pieces in one queue; their lists take up to about 100 MB.
QUEUED_PIECES = 100_000
GROUP_BITS = 8
GROUP_MASK = (1 << GROUP_BITS) - 1


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    find = ranks.get
    whole = find(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    after = list(range(1, n + 1))  # start of the next part
    before = list(range(-1, n))
    pair = [find(piece[i : i + 2]) for i in range(n - 1)]  # rank of the pair that starts here
    pair.append(None)
    # The queue: positions by rank, and a bit for every rank and every group of ranks in use.
    buckets: dict[int, list[int]] = {}
    groups: dict[int, int] = {}
    top = 0
    fresh = [(rank, i) for i, rank in enumerate(pair) if rank is not None]
    while True:
        for rank, i in fresh:
            bucket = buckets.get(rank)
            if bucket:
                heappush(bucket, i)
            else:
                buckets[rank] = [i]
                group = rank >> GROUP_BITS
                groups[group] = groups.get(group, 0) | 1 << (rank & GROUP_MASK)
                top |= 1 << group
        if not top:
            break
        group = (top & -top).bit_length() - 1
        bits = groups[group]
        rank = group << GROUP_BITS | (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        i = heappop(bucket)
        if not bucket:
            groups[group] = bits = bits & (bits - 1)
            if not bits:
                top &= top - 1
        fresh = []
        if pair[i] != rank:
            continue
        gone = after[i]
        after[i] = end = after[gone]
        before[end] = i
        pair[gone] = None
        pair[i] = new = find(piece[i : after[end]]) if end < n else None
        if new is not None:
            fresh.append((new, i))
        if i:
            left = before[i]
            pair[left] = new = find(piece[left:end])
            if new is not None:
                fresh.append((new, left))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes texts by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.separator = size = max(ranks.values(), default=-1) + 1
        self.single = np.array([ranks.get(bytes([byte]), size) for byte in range(256)], np.int32)
        # Every way to join two tokens into a third, by the number of the pair.
        joins = [
            (left * size + right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        pairs = np.array([*joins, (1 << 62, -1)], np.int64)
        self.pairs, self.joined = pairs[np.argsort(pairs[:, 0])].T.copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens; -1 where they do not join."""
        pair = left.astype(np.int64) * self.separator + right
        pair[(left == self.separator) | (right == self.separator)] = -1
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.joined[at], -1).astype(np.int32)

    def merge_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of many short pieces, merged in one queue."""
        # One list for all: a separator, which joins nothing, stands before each piece and at the end.
        lengths = np.array([len(piece) + 1 for piece in pieces])
        heads = np.concatenate([[0], np.cumsum(lengths)])
        token = self.single[np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)]
        token[heads] = self.separator
        owner = np.repeat(np.arange(len(pieces) + 1, dtype=np.int32), np.append(lengths, 1))
        after, before = np.arange(1, len(token) + 1, dtype=np.int32), np.arange(-1, len(token) - 1, dtype=np.int32)
        pair = np.append(self._rank(token[:-1], token[1:]), np.int32(-1))
        buckets: dict[int, list[int]] = {}
        groups = [0] * ((self.separator >> GROUP_BITS) + 1)
        top = 0
        # The pairs of the start stay in an array, sorted by rank; the buckets take what comes later.
        initial = np.argsort(pair, kind="stable").astype(np.int32)
        known, starts = np.unique(pair[initial], return_index=True)
        spans = dict(zip(known.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(pair)])))
        spans.pop(-1, None)
        for rank in spans:
            groups[rank >> GROUP_BITS] |= 1 << (rank & GROUP_MASK)
            top |= 1 << (rank >> GROUP_BITS)
        fresh = ()
        while True:
            for rank, i in fresh:
                bucket = buckets.get(rank)
                if bucket:
                    bucket.append(i)
                else:
                    buckets[rank] = [i]
                    groups[rank >> GROUP_BITS] |= 1 << (rank & GROUP_MASK)
                    top |= 1 << (rank >> GROUP_BITS)
            if not top:
                break
            group = (top & -top).bit_length() - 1
            bits = groups[group]
            rank = group << GROUP_BITS | (bits & -bits).bit_length() - 1
            groups[group] = bits = bits & (bits - 1)
            if not bits:
                top &= top - 1
            at = np.array(buckets.pop(rank, ()), np.int32)
            if rank in spans:
                at = np.concatenate([initial[slice(*spans.pop(rank))], at])
            at = at[pair[at] == rank]
            if not len(at):
                fresh = ()
                continue
            # The first pair of each piece is merged; others of the same rank wait, as the merge may change them.
            at.sort()
            ahead = np.append(True, np.diff(owner[at]) > 0)
            i, waiting = at[ahead], at[~ahead]
            gone = after[i]
            end, left = after[gone], before[i]
            after[i], before[end] = end, i
            pair[gone] = -1
            token[gone], token[i] = -1, rank
            changed = np.concatenate([i, left])
            pair[changed] = new = self._rank(token[changed], token[np.concatenate([end, i])])
            joins = new >= 0
            fresh = [*zip(new[joins].tolist(), changed[joins].tolist()), *((rank, k) for k in waiting.tolist())]
        left_over = (token >= 0) & (token < self.separator)
        ends = np.cumsum(left_over)[heads[1:]] * 4
        ids = token[left_over].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode_all(self, texts: list[str | None]) -> pa.Array:
        """The token ids of each text as binary."""
        split = regex.compile(PATTERN).findall
        found = [pa.array(split(text or ""), pa.large_string()) for text in texts]
        rows = np.concatenate([[0], np.cumsum([len(pieces) for pieces in found], dtype=np.int64)])
        pieces = pa.concat_arrays([pa.array([], pa.large_string()), *found]).dictionary_encode()
        distinct = [piece.encode() for piece in pieces.dictionary.to_pylist()]
        whole = [self.ranks.get(piece) for piece in distinct]
        ids = [b"" if rank is None else rank.to_bytes(4, "little") for rank in whole]
        short = [k for k, rank in enumerate(whole) if rank is None and len(distinct[k]) <= SHORT_PIECE]
        for start in range(0, len(short), QUEUED_PIECES):
            queued = short[start : start + QUEUED_PIECES]
            for k, merged in zip(queued, self.merge_pieces([distinct[k] for k in queued])):
                ids[k] = merged
        for k, rank in enumerate(whole):
            if rank is None and len(distinct[k]) > SHORT_PIECE:
                ids[k] = np.array(merge_piece(distinct[k], self.ranks), "<u4").tobytes()
        return joined_rows(pa.array(ids, pa.large_binary()), pieces.indices, rows)

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0].as_py()


def joined_rows(values: pa.Array, chosen: pa.Array, rows: np.ndarray) -> pa.Array:
    """For each row k the chosen values from ``rows[k]`` to ``rows[k + 1]``, joined."""
    if not len(chosen):
        return pa.array([b""] * (len(rows) - 1), pa.binary())
    parts = values.take(chosen)
    ends = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset :]
    bounds = pa.py_buffer(np.ascontiguousarray(ends[rows]))
    return pa.Array.from_buffers(pa.large_binary(), len(rows) - 1, [None, bounds, parts.buffers()[2]]).cast(pa.binary())


def _shared(spark: SparkSession, ranks_path: str):
    """The encoder on every executor; its size is that of the vocabulary."""
    return spark.sparkContext.broadcast(Encoder(read_ranks(ranks_path)))


def encode(documents: DataFrame, ranks_path: str, text_column: str = "text", to: str = "token_ids") -> DataFrame:
    """Add the token ids of a text column as binary (null text: no ids).

    Special tokens are ordinary text here. Every row is encoded by itself, so
    repeated rows, nulls and empty tables need no care. A column already named
    ``to`` is replaced.
    """
    encoder = _shared(documents.sparkSession, ranks_path)
    kept = [f for f in documents.schema if f.name != to]
    wanted = documents.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text_column).alias(to))
    schema = wanted.withColumn(to, F.col(to).cast("binary")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, to, SLICE_BYTES):
                columns = [*batch.columns[:-1], encoder.value.encode_all(batch.column(to).to_pylist())]
                yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return wanted.mapInArrow(run, schema)


def decode(tokens: DataFrame, ranks_path: str, ids_column: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for (null ids: no bytes)."""
    ranks = read_ranks(ranks_path)
    by_rank = {rank: token for token, rank in ranks.items()}
    shared = tokens.sparkSession.sparkContext.broadcast([by_rank.get(rank) for rank in range(max(by_rank, default=-1) + 1)])
    kept = [f for f in tokens.schema if f.name != to]
    wanted = tokens.select(*[F.col(f"`{f.name}`") for f in kept], F.col(ids_column).alias(to))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.large_binary())
        for whole in batches:
            for batch in by_bytes(whole, to):
                data, offsets = text_bytes(batch.column(to))
                decoded = joined_rows(table, pa.array(np.frombuffer(data.tobytes(), "<u4")), offsets // 4)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], decoded], names=batch.schema.names)

    return wanted.mapInArrow(run, wanted.schema)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_tokens(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and of the decoded bytes, per document."""
    ranks_path = ranks_path or default_ranks()
    tokens = encode(read_documents(spark, tables_dir).select("doc_id", "text"), ranks_path).drop("text")
    return decode(tokens, ranks_path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
