"""The text operators against brute-force versions, on made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from larder.llm import (
    byte_bpe,
    class_ngrams,
    exact_duplicates,
    jaccard_join,
    language_id,
    repeated_bytes,
    repeated_passages,
    repeats,
    source_mix,
    toxicity,
    version_sketch,
)

SCHEMA = "doc_id long, text string, lang string, source string, mark string"


def _rows():
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeilmnorst") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    base = [" ".join(draw.choice(words) for _ in range(n)) for n in (300, 120, 80, 60)]
    texts = [None, "", " \n", "One", "one", "a b", base[0], base[0].upper(), base[0] + " more", "x " + base[0]]
    texts += [base[1] + ". " + base[2], base[3] + "\n" + base[1], base[2] + "\0 " + base[2], "é" * 300, "long " * 3000]
    texts += [" ".join(draw.choice(words) for _ in range(40)) for _ in range(15)]
    return [(i, t, "en", (None, "b", "a")[i % 3], "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def test_exact_duplicates(documents, rows):
    lower = {i: "".join(c.lower() if c.isascii() else c for c in t or "") for i, t, *_ in rows}
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates.duplicate_groups(documents, keep="largest").collect()}
    assert got == {i: (max(k for k in lower if lower[k] == t), list(lower.values()).count(t)) for i, t in lower.items()}
    left = exact_duplicates.drop_duplicates(documents.union(documents))
    assert left.count() == len(set(lower.values())) and left.columns == documents.columns


def test_near_duplicates(documents, rows):
    def shingles(text):
        words = (text or "").lower().encode().split()
        return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(t) for i, t, *_ in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = jaccard_join.near_duplicate_groups(documents, width=3, percent=90).collect()
    assert {r.doc_id: (r.set_size, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert jaccard_join.drop_near_duplicates(documents.union(documents), 3, 90).count() == len(set(root.values()))


def test_near_copies_of_one_text_are_paired_by_the_changes_they_share(spark):
    # Made-up texts: 200 versions of one text, too far from it and from each other to link, each with one near copy.
    pick = random.Random(5)
    base = [f"w{k}" for k in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 401, 2):
        words = list(base)
        for place in pick.sample(range(150), 6):
            words[place] = f"new{i}x{place}"
        rows.append((i, " ".join(words)))
        words[pick.randrange(150)] = f"other{i}"
        rows.append((i + 1, " ".join(words)))
    texts = spark.createDataFrame(rows, "node long, text string")
    measured = jaccard_join._compared(spark.range(1, 401).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b")), texts, 3)
    centres = jaccard_join._near_centres(measured)
    assert {r.centre for r in centres.collect()} == {0} and centres.count() == 400
    pairs = {(r.a, r.b) for r in jaccard_join._pairs_by_changes(measured, centres, spark.createDataFrame([], "node long, component long"), 90).collect()}
    assert {(i, i + 1) for i in range(1, 401, 2)} <= pairs
    assert len(pairs) < 4000  # of 79,800

    groups = jaccard_join.near_duplicate_groups(texts.withColumnRenamed("node", "doc_id"), 3, 90)
    assert {r.doc_id: r.component_id for r in groups.collect()} == {0: 0} | {i: i - (i + 1) % 2 for i in range(1, 401)}


def test_repeated_passages(documents, rows):
    words = {i: (t or "").encode().split() for i, t, *_ in rows}
    runs = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = {}
    for i, own in words.items():
        gone = {p for k in range(len(own) - 34) if runs[tuple(own[k : k + 35])] > 1 for p in range(k, k + 35)}
        expected[i] = (len(own), len(gone), b" ".join(w for p, w in enumerate(own) if p not in gone).decode())
    got = repeated_passages.remove_repeated_passages(documents, window=35).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected


def test_repeated_bytes(documents, rows):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        raw, gone = (text or "").encode(), set()
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(raw[k : k + 100])
        expected[i] = bytes(b for p, b in enumerate(raw) if p not in gone)
    got = {r.doc_id: bytes(r.kept) for r in repeated_bytes.remove_earlier_bytes(documents).collect()}
    assert got == expected


def test_anchors_take_bounded_memory_and_do_not_depend_on_blocks(monkeypatch):
    pick = np.random.default_rng(3)
    data = pick.integers(97, 123, 6 << 20, dtype=np.uint8)
    offsets = np.concatenate([[0, 0], np.sort(pick.integers(0, len(data), 3000)), [len(data), len(data)]])
    tracemalloc.start()
    found = repeated_bytes.anchors(data, offsets, 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20
    monkeypatch.setattr(repeated_bytes, "ANCHOR_BLOCK", len(data))
    for part, whole in zip(found, repeated_bytes.anchors(data, offsets, 100)):
        assert np.array_equal(part, whole)


def _long_texts():
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeilmnorst") for _ in range(draw.randint(2, 8))) for _ in range(3000)]
    return pa.array([" ".join(draw.choices(words, k=1000)) for _ in range(1400)])


def _peak_mb(work):
    tracemalloc.start()
    work()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak >> 20


def test_languages_are_learnt_in_bounded_memory():
    texts = _long_texts()
    batch = pa.record_batch([pa.array(["en", "de"] * 700), texts], names=["language", "text"])
    language_id.letters_of(texts[:1])  # builds the table of letters
    assert _peak_mb(lambda: list(language_id.language_sums(iter([batch]), 64, 3, 7))) < 120


def test_shingles_take_bounded_memory():
    texts = _long_texts()
    assert _peak_mb(lambda: jaccard_join.shingle_sets(texts, 3)) < 120


def test_rows_that_share_an_id(spark, rows):
    # Made-up rows: one twice, one id with two texts that repeat a third, two rows without an id.
    a, b, c = (rows[k][1] for k in (6, 11, 25))
    texts = [(1, a), (1, a), (2, b), (2, b + " " + c), (3, c), (None, c), (None, "a few words"), (4, None)]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in repeated_bytes.remove_earlier_bytes(documents).collect())
    assert len(kept) == len(texts)
    assert [t for i, t in kept if i == 1] == ["", a]
    first, second = (t for i, t in kept if i == 2)
    assert (first, second) in (("", b + " " + c), (" " + c, b), (b, " " + c), (b + " " + c, ""))
    assert [t for i, t in kept if i in (3, 4)] == ["", ""]
    assert [t for i, t in kept if i == 0] == sorted([c, "a few words"])
    passages = repeated_passages.remove_repeated_passages(documents, window=35).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in passages) == sorted(
        (i or 0, len((t or "").split()), 0 if t in (None, "a few words") else len(t.split())) for i, t in texts
    )


def test_filter_holds_its_first_and_last_place(spark):
    places = [0, 1, 32767, 32768, 2**26 - 1]
    packed = repeats.collect_filter(spark.createDataFrame([(p,) for p in places], "bit long"))
    assert np.flatnonzero(np.unpackbits(packed)).tolist() == places


def test_byte_bpe_equals_the_library_and_decodes(documents, rows):
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    tokens = byte_bpe.decode(byte_bpe.encode(documents, byte_bpe.default_ranks()), byte_bpe.default_ranks())
    texts = {i: t or "" for i, t, *_ in rows}
    for r in tokens.collect():
        assert np.frombuffer(bytes(r.token_ids), "<u4").tolist() == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id]
    odd = "ab" * 5000 + "  \x1c  x  \r\n"
    assert np.frombuffer(byte_bpe.Encoder(ranks).encode(odd), "<u4").tolist() == library.encode_ordinary(odd)


def test_source_mix(documents):
    mixed = source_mix.mix(documents).collect()
    assert len(mixed) == documents.count() and all(r.taken <= 2 * r.size for r in mixed)
    total = sum(r["size"] for r in mixed)
    targets = {(r.source_size, r.target) for r in mixed}
    assert abs(sum(t for _, t in targets) - 1.5 * total) < 1e-6 * total
    assert sorted(r.taken for r in source_mix.mix(documents).collect()) == sorted(r.taken for r in mixed)
    assert source_mix.mixed_documents(documents).count() == sum(r.epochs for r in mixed)


def _pieces(text):
    found = set()
    for piece in re.split(version_sketch.PIECE_END, text, flags=re.ASCII):
        raw = piece.encode()
        found.update(re.findall(version_sketch.LONG_PIECE, raw.decode("latin-1")) if len(raw) > version_sketch.SHORT_PIECE else [piece])
    return found - {""}


def test_version_sketch(spark, rows):
    # Made-up rows: besides the odd texts, one id with two texts, one row three times and two rows without an id.
    texts = [(i, t) for i, t, *_ in rows] + [(6, "Another text. Of id 6."), (9, rows[9][1]), (9, rows[9][1]), (None, "No id, here."), (None, None)]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in texts], "doc_id long, text string, mark string")
    got = version_sketch.edited_versions(documents).collect()
    assert Counter((r.doc_id, r.n_chars) for r in got) == Counter((i, len(t or "")) for i, t in texts)

    def likeness(one, other):
        one, other = _pieces(one), _pieces(other)
        return len(one & other) / len(one | other) if one | other else 1.0

    # Rows that share an id follow each other in an order of their own, so only the others are compared.
    by_id = {i: t or "" for i, t in texts}
    for r in got:
        if r.doc_id in (None, 0, 6, 7, 9, 10):
            continue
        text, following = by_id[r.doc_id], by_id[r.doc_id - 1]
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.near_edited == pytest.approx(likeness(text, edited)) and r.near_next == pytest.approx(likeness(text, following))
    assert len({tuple(r) for r in got if r.doc_id == 9}) == 1
    assert version_sketch.edited_versions(documents.where("false")).count() == 0


def test_version_sketch_finds_what_long_unbroken_texts_share(spark):
    # Made-up texts without marks: words, Chinese characters without spaces, and one letter only.
    draw = random.Random(5)
    words = " ".join("".join(draw.choice("abcdefghiklmnoprstuw") for _ in range(5)) for _ in range(600))
    signs = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(1500))
    rows = [(k, t, t[: len(t) * 2 // 3] + "new" * (len(t) // 9), t[:700] + "new" + t[700:]) for k, t in enumerate([words, words[:200], signs, "a" * 900])]
    texts = spark.createDataFrame(rows, "doc_id long, text string, end string, middle string")
    got = version_sketch.compare_versions(texts, {"end": "near_end", "middle": "near_middle"}).orderBy("doc_id").collect()
    assert all(r.near_end > 0 for r in got), got
    assert all(got[k].near_end > 0.4 and got[k].near_middle > 0.75 for k in (0, 2)), [(r.near_end, r.near_middle) for r in got]


def test_class_ngrams_beat_single_words(documents):
    scores = class_ngrams.score_texts(documents, documents, classes=8).collect()
    assert len(scores) == documents.count() and all(r.n_known == r.n_tokens for r in scores)
    assert sum(r.score for r in scores) > sum(r.base_score for r in scores)


def test_class_ngrams_count_every_row_alone(spark, rows, monkeypatch):
    # Made-up rows: besides the odd texts, one id with three texts and two rows without an id.
    monkeypatch.setattr(class_ngrams, "COMMON_WORDS", 5)
    texts = [(i, t) for i, t, *_ in rows] + [(6, "unseen words here"), (6, rows[11][1]), (None, rows[12][1]), (None, "other unseen")]
    learnt = [t for i, t, *_ in rows if i % 3]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    training = spark.createDataFrame([(i, t) for i, t, *_ in rows if i % 3], "doc_id long, text string")

    def tokens(text):
        return [*(text or "").encode().lower().split(), None]  # None ends a text

    counts = Counter(t for text in learnt for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)

    def expected(text):
        own = tokens(text)
        base = sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        return len(own), sum(counts[t] > 0 for t in own), total, round(float(base), 4)

    got = class_ngrams.score_texts(documents, training, classes=8).collect()
    found = Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got)
    assert found == Counter((i, *expected(t)) for i, t in texts)


def test_class_ngrams_learn_the_class_of_every_common_word(spark):
    # Made-up words with one ending: each text is one of 1,000 first words and one of 1,000 second words.
    text = "format_string('a%04dxyz b%04dxyz', id % 1000, (7 * id + id div 1000) % 1000)"
    texts = spark.range(30_000).selectExpr("id AS doc_id", f"{text} AS text")
    scores = class_ngrams.score_texts(texts, texts, classes=8)
    assert scores.agg(F.avg("score")).first()[0] > -6.4  # -6 if first and second words are told apart perfectly


def test_language_id(spark, documents):
    lines = [("the cat and the dog that was there", "en"), ("der hund und die katze sind nicht hier", "de")]
    labelled = spark.createDataFrame(lines * 5, "text string, lang string")
    found = language_id.identify(documents.select("doc_id", "text"), language_id.learn_prototypes(labelled)).collect()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.score <= 1 for r in found)
    again = language_id.identify(labelled, language_id.learn_prototypes(labelled)).collect()
    assert all(r.lang == r.lang_pred for r in again)


def test_toxicity(spark):
    clean = [(i, f"good morning number {i} to all of you", 0) for i in range(60)]
    toxic = [(100 + i, f"you are such a moron number {i}", 1) for i in range(30)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(clean + toxic, "doc_id long, text string, toxic int"))
    texts = [("a m0rоn indeed",), ("good evening",), (None,), ("",)]
    scores = [r.score for r in toxicity.score_toxicity(spark.createDataFrame(texts, "text string"), lexicon).collect()]
    assert scores[0] > 0.5 and max(scores[1:]) < 0.5


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    results = [
        exact_duplicates.duplicate_groups(empty), jaccard_join.near_duplicate_groups(empty), source_mix.mix(empty),
        repeated_passages.remove_repeated_passages(empty), repeated_bytes.remove_earlier_bytes(empty),
        class_ngrams.score_texts(empty, empty), language_id.keep_identified(empty),
    ]
    assert [r.where(F.lit(True)).count() for r in results] == [0] * len(results)
