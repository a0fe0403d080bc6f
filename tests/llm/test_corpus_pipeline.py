"""The corpus pipeline on a small table with odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from larder.llm import byte_bpe
from larder.llm.corpus import by_bytes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, folder, texts):
    rows = [(i, t, "en" if i % 4 else None, ("web", "books", None)[i % 3], len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))


def test_pipeline_keeps_one_document_of_each_group(spark, tmp_path):
    # Made-up texts: twelve different ones, then copies, a near copy, and texts without a letter.
    draw = random.Random(11)
    words = ["".join(draw.choice("abcdeilmnorst") for _ in range(draw.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(draw.choice(words) for _ in range(150)) for _ in range(12)]
    odd = [texts[0], texts[0].upper(), texts[1] + " more", None, "", "12 34", texts[2]]
    _write(spark, tmp_path, list(enumerate(texts + odd)))
    rows = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "text", "lang", "source", "n_chars", "token_ids"} <= set(rows.columns)
    decoded = byte_bpe.decode(rows, byte_bpe.default_ranks()).collect()
    assert all(bytes(r.decoded).decode() == r.text for r in decoded)
    kept = {r.doc_id: r.text.lower().removesuffix(" more") for r in decoded}
    # The mix may leave a document out, but never brings two of one group.
    assert kept and set(kept.values()) <= set(texts) and len(set(kept.values())) == len(kept)


def test_filtering_stages_keep_every_clean_document(spark, tmp_path):
    # Made-up texts, all different.
    draw = random.Random(12)
    words = ["".join(draw.choice("abcdeilmnorst") for _ in range(draw.randint(2, 8))) for _ in range(300)]
    _write(spark, tmp_path, [(i, " ".join(draw.choice(words) for _ in range(80))) for i in range(10)])
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.count() == 10, name


def test_pipeline_on_an_empty_table(spark, tmp_path):
    _write(spark, tmp_path, [(0, None)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("rows", [None, 3])
def test_slices_hold_every_row_once(rows):
    batch = pa.RecordBatch.from_pydict({"text": ["a" * n for n in (0, 5, 50, 1, 1, 1, 1, 1)]})
    slices = list(by_bytes(batch, "text", 10, rows))
    assert pa.Table.from_batches(slices).equals(pa.Table.from_batches([batch]))
    assert max(s.num_rows for s in slices) <= (rows or 5)
    assert np.all([s.num_rows for s in slices])
