"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram is bound by
multiplying its letters' vectors, each rotated by the letter's place. The sum
of a text's n-gram vectors is its profile, and the sum over all texts of a
language is the language's prototype. A document gets the language whose
prototype has the highest cosine with its profile.

Letter vectors come from the code point and a seed, so every task builds the
same ones and nothing is exchanged but one profile per language and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.corpus import by_bytes, mixed, read_documents, remainder, spare_name

DIMENSIONS = 1024
LENGTH = 3
UNDETERMINED = "und"
#: Different n-grams bound at once, which bounds a task's memory.
_BLOCK = 4096
#: Texts judged at once; each has a count for every n-gram of a block.
_TEXTS = 2048
#: Text bytes worked on at once. The n-grams of a slice take about a hundred times its bytes.
_SLICE_BYTES = 1 << 20
_GAP = 0  # stands for any run of other characters than letters


def _letter_table() -> np.ndarray:
    """Lower-case code point for each letter, else the gap."""
    table = np.full(0x110000, _GAP, np.int32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


_tables: dict[str, np.ndarray] = {}


def letters_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts with one gap around each word, and the text of each."""
    if "letters" not in _tables:
        _tables["letters"] = _letter_table()
    strings = [" " + (t or "") + " " for t in texts.to_pylist()]
    points = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _tables["letters"][points]
    owner = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != _GAP) | (letters[:-1] != _GAP) | (owner[1:] != owner[:-1])
    return letters[keep], owner[keep]


def bound_vectors(grams: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """One row of +1 and -1 for each n-gram (rows of letters)."""
    alphabet, place = np.unique(grams, return_inverse=True)
    place = place.reshape(grams.shape)
    lanes = np.arange(dimensions, dtype=np.uint64)
    words = mixed((alphabet.astype(np.uint64)[:, None] << np.uint64(20)) + lanes + np.uint64(seed << 42))
    signs = (words >> np.uint64(63)).astype(bool)
    bound = signs[place[:, 0]]
    for k in range(1, grams.shape[1]):
        bound ^= np.roll(signs, k, axis=1)[place[:, k]]
    return np.where(bound, np.float32(-1), np.float32(1))


def profiles(owner: np.ndarray, letters: np.ndarray, groups: np.ndarray, count: int, dimensions: int, length: int, seed: int) -> np.ndarray:
    """Sum of the n-gram vectors of each group; ``groups[i]`` is the group of text i."""
    out = np.zeros((count, dimensions), np.float32)
    n = len(letters) - length + 1
    if n <= 0:
        return out
    grams = np.zeros(n, np.int64)
    for k in range(length):
        grams = grams << 21 | letters[k : k + n]
    whole = (owner[:n] == owner[length - 1 :]) & (groups[owner[:n]] >= 0)
    grams, group = grams[whole], groups[owner[:n][whole]]
    distinct, code = np.unique(grams, return_inverse=True)
    pairs, times = np.unique(code.astype(np.int64) * count + group, return_counts=True)
    code, group = np.divmod(pairs, count)
    for start in range(0, len(distinct), _BLOCK):
        block = distinct[start : start + _BLOCK]
        parts = np.stack([block >> 21 * (length - 1 - k) & 0x1FFFFF for k in range(length)], axis=1)
        vectors = bound_vectors(parts, dimensions, seed)
        low, high = np.searchsorted(code, [start, start + len(block)])
        counts = np.zeros((count, len(block)), np.float32)
        counts[group[low:high], code[low:high] - start] = times[low:high]
        out += counts @ vectors
    return out


def language_sums(batches: Iterator[pa.RecordBatch], dimensions: int, length: int, seed: int) -> Iterator[pa.RecordBatch]:
    """One row for each language among the rows (language, text): the sum of its texts' profiles."""
    sums: dict[str, np.ndarray] = {}
    for whole in batches:
        for batch in by_bytes(whole, "text", _SLICE_BYTES):
            named = batch.column("language").dictionary_encode()
            letters, owner = letters_of(batch.column("text"))
            names = named.dictionary.to_pylist()
            found = profiles(owner, letters, named.indices.to_numpy(), len(names), dimensions, length, seed)
            for name, profile in zip(names, found):
                sums[name] = sums.get(name, 0) + profile.astype(np.float64)
    yield pa.RecordBatch.from_pydict(
        {"language": pa.array(list(sums), pa.string()), "profile": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))}
    )


def learn_prototypes(
    labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
    dimensions: int = DIMENSIONS, length: int = LENGTH, seed: int = 7,
) -> dict[str, np.ndarray]:
    """The prototype of each language, learnt from every labelled text.

    Rows with a null text or language teach nothing. What comes back to the
    driver is one vector for each language.
    """
    rows = labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).dropna()
    parts = rows.mapInArrow(
        lambda batches: language_sums(batches, dimensions, length, seed), "language string, profile array<double>"
    )
    added = (
        parts.select("language", F.posexplode("profile").alias("lane", "value"))
        .groupBy("language", "lane").agg(F.sum("value").alias("value"))
        .groupBy("language").agg(F.sort_array(F.collect_list(F.struct("lane", "value"))).alias("profile"))
    )
    return {row.language: np.array([x.value for x in row.profile]) for row in added.orderBy("language").collect()}


def identify(
    documents: DataFrame, prototypes: dict[str, np.ndarray], text_column: str = "text",
    length: int = LENGTH, seed: int = 7, language_to: str = "lang_pred", score_to: str = "score",
) -> DataFrame:
    """Add the most similar language and its cosine (0 to 1) to every document.

    A text that is null or has no letter is undetermined with score 0. Rows
    are judged one by one; the whole text counts. Columns already named like
    the new ones are replaced.
    """
    kept = [c for c in documents.columns if c not in (language_to, score_to)]
    judged = spare_name(kept, "judged")
    wanted = documents.select(*[F.col(f"`{c}`") for c in kept], F.col(text_column).alias(judged))
    schema = wanted.drop(judged).withColumns({language_to: F.lit("").cast("string"), score_to: F.lit(0.0)}).schema
    names = list(prototypes)
    dimensions = len(next(iter(prototypes.values()))) if names else DIMENSIONS
    matrix = np.zeros((len(names), dimensions), np.float32)
    for k, name in enumerate(names):
        matrix[k] = prototypes[name] / max(np.linalg.norm(prototypes[name]), 1e-12)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, judged, _SLICE_BYTES, _TEXTS):
                n = batch.num_rows
                letters, owner = letters_of(batch.column(judged))
                found = profiles(owner, letters, np.arange(n), n, dimensions, length, seed)
                lettered = np.bincount(owner, letters != _GAP, n) > 0
                norm = np.maximum(np.linalg.norm(found, axis=1), 1e-12)
                cosine = found @ matrix.T / norm[:, None] if names else np.zeros((n, 1))
                best = cosine.argmax(axis=1)
                language = [names[k] if ok and names else UNDETERMINED for k, ok in zip(best, lettered)]
                score = np.where(lettered, np.clip(cosine.max(axis=1), 0, 1), 0).astype(np.float64)
                columns = [*batch.columns[:-1], pa.array(language, pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, language_to, score_to])

    return wanted.mapInArrow(run, schema)


def keep_identified(
    documents: DataFrame, text_column: str = "text", language_column: str = "lang",
    least_score: float = 0.25, judged_length: int = 200,
) -> DataFrame:
    """The documents whose text is in one of the labelled languages.

    A text without a letter goes, and so does a text of ``judged_length``
    characters or more that resembles no language. Shorter texts hold too few
    n-grams to be judged by their score and stay. Without any labelled text
    there is nothing to compare with, and only texts without a letter go. The
    columns are those of the input.
    """
    language, score = spare_name(documents.columns, "language"), spare_name(documents.columns, "likeness")
    prototypes = learn_prototypes(documents, text_column, language_column)
    if not prototypes:
        return documents.where(F.col(text_column).rlike(r"\p{L}"))
    judged = identify(documents, prototypes, text_column, language_to=language, score_to=score)
    likely = (F.col(score) >= least_score) | (F.length(text_column) < judged_length)
    return judged.where((F.col(language) != UNDETERMINED) & likely).drop(language, score)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    documents = read_documents(spark, tables_dir)
    prototypes = learn_prototypes(documents.where(remainder("doc_id", 3) != 1))
    rows = documents.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "text")
    return identify(rows, prototypes).select("doc_id", "held_out", "lang_pred", "score")
