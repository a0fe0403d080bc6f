"""Language-model scores from a class-based bigram model.

Every word belongs to a class. A word's probability is that of its class after
the class before it, times the word's share of its class. The classes come
from exchange clustering: a word moves to the class that raises the likelihood
of the class bigrams most, until no move helps. Clustered first are the most
frequent words and, for all others, their endings, so that any word has a class.
Then every other word that is not rare moves to the class that its own
neighbours make most likely. These words are spread over the tasks, and their
number grows with the vocabulary. All counts come from all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.corpus import Words, by_bytes, read_documents, remainder, stored, string_hashes, words_of

CLASSES = 48
CLUSTERED_WORDS = 600
CLUSTERED_ENDINGS = 600
ENDING = 3  # characters
#: Occurrences from which a word's neighbours tell its class better than its ending does.
LEAST_SEEN = 20
#: Neighbour counts that one task adds up at once.
GROUP_COUNTS = 4_000_000
#: Words whose counts every task holds; the counts of others are joined.
COMMON_WORDS = 200_000
END = 1  # the hash that stands for the end of a text
#: Weight of the class frequencies within the transitions.
PRIOR = 20.0


class Symbols:
    """Maps words to what is clustered: a frequent word, an ending, or the rest."""

    def __init__(self, words: list[str], endings: list[str]) -> None:
        self.words, self.endings = words, endings
        self.count = len(words) + len(endings) + 2
        self.end = self.count - 1

    def of(self, words: pa.Array) -> np.ndarray:
        text = words.cast(pa.string())
        frequent = pc.fill_null(pc.index_in(text, pa.array(self.words, pa.string())), -1).to_numpy(zero_copy_only=False)
        ending = pc.utf8_slice_codeunits(pc.utf8_reverse(text), 0, ENDING)
        known = pc.fill_null(pc.index_in(ending, pa.array([e[::-1] for e in self.endings], pa.string())), len(self.endings))
        return np.where(frequent >= 0, frequent, len(self.words) + known.to_numpy(zero_copy_only=False))


def _with_ends(words: Words, values: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """One value for each token, an end after every text, and the bounds of the texts."""
    return np.insert(values, words.bounds[1:], end), words.bounds + np.arange(len(words.bounds))


def _counted(texts: DataFrame, keys_of, schema: str) -> DataFrame:
    """Sum over all texts of the (key, count) pairs that ``keys_of`` gives for each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "text"):
                keys, counts = keys_of(batch.column("text"))
                yield pa.RecordBatch.from_arrays([keys, pa.array(counts, pa.int64())], names=["key", "n"])

    return texts.select("text").mapInArrow(run, f"key {schema}, n long").groupBy("key").agg(F.sum("n").alias("n"))


def exchange_clusters(pairs: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Assign symbols to classes so that class bigrams are as likely as possible.

    ``pairs[a, b]`` counts b after a. Starts from classes by frequency rank.
    """
    size = len(pairs)
    total = pairs.sum(axis=0) + pairs.sum(axis=1)
    place = np.empty(size, np.int64)
    order = np.argsort(-total, kind="stable")
    place[order] = np.arange(size) % classes
    member = np.eye(classes)[place]
    table = member.T @ pairs @ member

    def gain(x):
        return x * np.log(np.maximum(x, 1e-12))

    for _ in range(sweeps):
        moved = 0
        for symbol in order[total[order] > 0]:
            own, loop = place[symbol], pairs[symbol, symbol]
            after = pairs[symbol] @ member
            before = pairs[:, symbol] @ member
            after[own] -= loop
            before[own] -= loop
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= loop
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            # Change of the likelihood for each class the symbol could join.
            change = (gain(table + after) - gain(table)).sum(axis=1) + (gain(table.T + before) - gain(table.T)).sum(axis=1)
            corner = np.diag(table)
            change += gain(corner + after + before + loop) - gain(corner + after) - gain(corner + before) + gain(corner)
            change -= gain(rows + after.sum() + loop) - gain(rows) + gain(columns + before.sum() + loop) - gain(columns)
            # Sums of the other classes change alike whatever class is chosen.
            best = int(np.argmax(change))
            if change[best] <= change[own] + 1e-9:
                best = own
            moved += best != own
            place[symbol] = best
            member[symbol] = 0
            member[symbol, best] = 1
            table[best] += after
            table[:, best] += before
            table[best, best] += loop
        if not moved:
            break
    return place


def _neighbour_weights(transitions: np.ndarray) -> np.ndarray:
    """What a neighbour of each class, before and then after a word, adds to the word's log-likelihood in each class."""
    smooth = transitions + PRIOR * np.outer(transitions.sum(axis=1), transitions.sum(axis=0)) / max(transitions.sum(), 1) ** 2 + 1e-9
    before = np.log(smooth) - np.log(smooth.sum(axis=0))
    after = np.log(smooth.T) - np.log(smooth.sum(axis=1))
    return np.concatenate([before, after])[:, :-1]  # no word joins the end of a text


def classes_by_neighbours(texts: DataFrame, words: np.ndarray, kinds_of, transitions: np.ndarray, tokens: int) -> np.ndarray:
    """The best class for each of ``words`` (sorted hashes), from its neighbours in all texts.

    ``kinds_of`` gives the present class of the words in an array, and
    ``transitions`` how often these classes follow each other.
    """
    kinds = len(transitions)
    weights = _neighbour_weights(transitions)
    parts = max(64, -(-2 * tokens // GROUP_COUNTS))
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "text"):
                found = words_of(batch.column("text"), lower=True)
                line, _ = _with_ends(found, kinds_of(found.distinct)[found.codes], kinds - 1)
                own, _ = _with_ends(found, _places(shared.value, string_hashes(found.distinct).view(np.int64))[found.codes], -1)
                at = np.flatnonzero(own >= 0)  # never the last, which is an end
                before = np.where(at > 0, line[at - 1], kinds - 1)
                keys = np.concatenate([own[at] * 2 * kinds + before, own[at] * 2 * kinds + kinds + line[at + 1]])
                keys, counts = np.unique(keys, return_counts=True)
                part = keys // (2 * kinds) % parts
                order = np.argsort(part, kind="stable")
                keys, counts, part = keys[order], counts[order].astype(np.int32), part[order]
                numbers, cuts = np.unique(part, return_index=True)
                cuts = pa.array(np.append(cuts, len(part)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers.astype(np.int32)), pa.ListArray.from_arrays(cuts, pa.array(keys)), pa.ListArray.from_arrays(cuts, pa.array(counts))],
                    names=["part", "keys", "counts"],
                )

    def choose(group: pa.Table) -> pa.Table:
        keys, counts = (group.column(c).combine_chunks().flatten().to_numpy() for c in ("keys", "counts"))
        word, neighbour = np.divmod(keys, 2 * kinds)
        distinct, row = np.unique(word, return_inverse=True)
        seen = np.bincount(row * 2 * kinds + neighbour, counts, len(distinct) * 2 * kinds).reshape(-1, 2 * kinds)
        return pa.table({"word": pa.array(distinct), "kind": pa.array((seen @ weights).argmax(axis=1).astype(np.int32))})

    messages = texts.select("text").mapInArrow(send, "part int, keys array<long>, counts array<int>")
    chosen = messages.groupBy("part").applyInArrow(choose, "word long, kind int").toArrow()
    out = np.zeros(len(words), np.int32)
    out[chosen.column("word").to_numpy()] = chosen.column("kind").to_numpy()
    return out


def _places(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands among the sorted ones, or -1."""
    if not len(sorted_hashes):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    return np.where(sorted_hashes[at] == hashes, at, -1)


def score_texts(
    documents: DataFrame, training: DataFrame, classes: int = CLASSES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Learns from the texts of ``training`` and scores those of ``documents``,
    both whole. ``score`` is the log10 probability of the text and its end;
    ``base_score`` is that of single words with half a count added to each and
    to one unknown word. A-Z are folded; a null text is an empty one. Ids are
    expected to be unique. Without training texts every word is unknown.
    """
    spark = documents.sparkSession
    learn = training.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def words(texts: pa.Array):
        found = words_of(texts, lower=True)
        return found.distinct, np.bincount(found.codes, minlength=len(found.distinct))

    counted = _counted(learn, words, "binary")
    mapped = counted.select(F.col("key").cast("string").alias("word"), "n", F.xxhash64("key").alias("rank"))
    vocabulary = stored(mapped, "vocabulary")
    texts_learnt = learn.count()
    totals = vocabulary.agg(F.count("*"), F.sum("n")).first()
    distinct, tokens = totals[0] + (texts_learnt > 0), (totals[1] or 0) + texts_learnt

    frequent = [r.word for r in vocabulary.orderBy(F.desc("n"), "word").limit(CLUSTERED_WORDS).collect()]
    ending = F.when(F.length("word") < ENDING, F.col("word")).otherwise(F.substring("word", -ENDING, ENDING))
    endings = vocabulary.where(~F.col("word").isin(frequent)) if frequent else vocabulary
    endings = endings.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(CLUSTERED_ENDINGS)
    symbols = Symbols(frequent, [r.ending for r in endings.collect()])

    def pairs(texts: pa.Array):
        found = words_of(texts, lower=True)
        line, _ = _with_ends(found, symbols.of(found.distinct)[found.codes], symbols.end)
        keys, counts = np.unique(np.append(symbols.end, line[:-1]) * symbols.count + line, return_counts=True)
        return pa.array(keys), counts

    counted = _counted(learn, pairs, "long").toArrow()
    table = np.zeros(symbols.count**2)
    table[counted.column("key").to_numpy()] = counted.column("n").to_numpy()
    table = table.reshape(symbols.count, symbols.count)
    place = exchange_clusters(table[:-1, :-1], classes)
    place = np.append(place, classes)  # the end of a text is a class of its own
    kinds = classes + 1

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(string_hashes(batch.column("word")).view(np.int64))], names=["word"])

    others = vocabulary.where(F.col("n") >= LEAST_SEEN).where(~F.col("word").isin(frequent)) if frequent else vocabulary
    others = np.sort(others.select("word").mapInArrow(hashed, "word long").toArrow().column("word").to_numpy())
    member = np.eye(kinds)[place]
    chosen = classes_by_neighbours(learn, others, lambda words: place[symbols.of(words)], member.T @ table @ member, tokens)
    moved = spark.sparkContext.broadcast((others, chosen))

    def kinds_of(words: pa.Array) -> np.ndarray:
        known, kind = moved.value
        at = _places(known, string_hashes(words).view(np.int64))
        return np.where(at >= 0, kind[at] if len(kind) else 0, place[symbols.of(words)])

    def class_pairs(texts: pa.Array):
        found = words_of(texts, lower=True)
        line, _ = _with_ends(found, kinds_of(found.distinct)[found.codes], classes)
        keys, counts = np.unique(np.append(classes, line[:-1]) * kinds + line, return_counts=True)
        return pa.array(keys), counts

    transitions = np.zeros((kinds, kinds))
    for row in _counted(learn, class_pairs, "long").collect():
        transitions[divmod(row.key, kinds)] = row.n

    def kinds_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = kinds_of(batch.column("word"))
            hashes = string_hashes(batch.column("word")).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), batch.column("n"), pa.array(kind, pa.int32())], names=["word", "n", "kind"])

    lexicon = stored(vocabulary.select("word", "n").mapInArrow(kinds_of_words, "word long, n long, kind int"), "word-counts")
    members = np.zeros(kinds)
    for row in lexicon.groupBy("kind").count().collect():
        members[row.kind] = row["count"]
    members[classes] = texts_learnt > 0

    prior = (transitions.sum(axis=0) + 0.5) / (transitions.sum() + 0.5 * kinds)
    likely = (transitions + PRIOR * prior) / (transitions.sum(axis=1, keepdims=True) + PRIOR)
    mass = transitions.sum(axis=0) + 0.5 * (members + 1)
    steps = np.log10(likely) - np.log10(mass)  # all of a token's score but its own count

    common = lexicon.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).select("word", "n").toArrow()
    order = np.argsort(common.column("word").to_numpy())
    shared = spark.sparkContext.broadcast((common.column("word").to_numpy()[order], common.column("n").to_numpy()[order]))
    end_weight = np.log10(texts_learnt + 0.5)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value
        for whole in batches:
            for batch in by_bytes(whole, "text"):
                found = words_of(batch.column("text"), lower=True)
                line, bounds = _with_ends(found, kinds_of(found.distinct)[found.codes], classes)
                previous = np.append(classes, line[:-1])
                path = np.add.reduceat(steps[previous, line], bounds[:-1])
                hashes = string_hashes(found.distinct).view(np.int64)
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                met = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                weight = np.where(met, np.log10((counts[at] if len(known) else 0) + 0.5), 0.0)
                sums, _ = _with_ends(found, weight[found.codes], end_weight)
                seen, _ = _with_ends(found, met[found.codes].astype(np.int64), int(texts_learnt > 0))
                open_words = np.flatnonzero(~met[found.codes])
                row = np.searchsorted(found.bounds, open_words, side="right") - 1
                rare = hashes[found.codes[open_words]]
                cuts = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.add.reduceat(seen, bounds[:-1])),
                        pa.array(np.add.reduceat(sums, bounds[:-1])), pa.array(path),
                        pa.ListArray.from_arrays(pa.array(cuts), pa.array(rare)),
                    ],
                    names=["doc_id", "n_tokens", "met", "weight", "path", "rare"],
                )

    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = documents.schema[id_column].dataType.simpleString()
    scores = texts.mapInArrow(score, f"doc_id {kind}, n_tokens long, met long, weight double, path double, rare array<long>")
    # Ids may repeat or be missing, so each row gets a number, which the stored table fixes.
    scored = stored(scores.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(lexicon.select("word", "n"), "word", "left")
        .groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))).alias("rest"))
    )
    weight = F.col("weight") + F.coalesce("rest", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("met") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (weight - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))).alias("base_score"),
        (weight + F.col("path")).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from four fifths of them."""
    documents = read_documents(spark, tables_dir)
    scores = score_texts(documents, documents.where(remainder("doc_id", 5) != 1))
    return scores.select(
        "doc_id", (remainder("doc_id", 5) == 1).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )
