"""The manifest against a plain recursive version, on made-up rows."""

import hashlib

from pyspark.sql import functions as F

from larder.llm.merkle_manifest import folded, leaf_digest, proof_text, prove

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree long, kept string"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(row):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _climb(digests):
    """The root of a list of digests and, for each, the digests beside its path."""
    beside, at, level = [[] for _ in digests], list(range(len(digests))), list(digests)
    while len(level) > 1:
        runs = [level[k : k + 3] for k in range(0, len(level), 3)]
        for leaf, place in enumerate(at):
            beside[leaf] += [d for k, d in enumerate(runs[place // 3]) if k != place % 3]
        at, level = [place // 3 for place in at], [_h(*run) for run in runs]
    return level[0], beside


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, bytes.fromhex(_leaf(r)))) for s in sources]
    trees = [_climb([_leaf(r) for r in group]) for group in groups]
    root, above = _climb([subroot for subroot, _ in trees])
    return sorted(
        (str(r[0]), _leaf(r), subroot, root, "".join(own + up))
        for group, (subroot, beside), up in zip(groups, trees, above) for r, own in zip(group, beside)
    )


def _got(proofs):
    rows = proofs.withColumn("text", proof_text(F.col("proof"))).collect()
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.text) for r in rows)


def _rows():
    rows = [(k, f"s{k % 4}" if k % 9 else None, "en", k, f"text é {k}\n", 0, "clash") for k in range(60)]
    rows += [(100 + k, "big", None, None, None if k % 5 == 0 else "", 0, "clash") for k in range(100)]
    return rows + [(500, "alone", "en", 1, "x", 0, "y"), (7, "s3", "en", 7, "same id", 0, "y"), (None, "s1", None, None, "", 0, None)] + rows[:3]


def test_manifest_equals_a_plain_version(spark):
    rows = _rows()
    assert _got(prove(spark.createDataFrame(rows, SCHEMA).repartition(5))) == expected(rows)


def test_small_manifests(spark):
    for rows in ([], _rows()[:1], _rows()[1:3], [(k, f"s{k}", None, None, None, 0, None) for k in range(10)]):
        assert _got(prove(spark.createDataFrame(rows, SCHEMA))) == (expected(rows) if rows else [])


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    documents = spark.createDataFrame(_rows()[:60], SCHEMA)
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    seen = leaf_digest(*[changed if f == "text" else F.col(f) for f in FIELDS])
    proofs = prove(documents.withColumn("seen", seen), keep=("doc_id", "seen"))
    rows = proofs.select("doc_id", (folded(F.col("seen"), F.col("proof")) == F.col("root")).alias("holds")).collect()
    assert len(rows) == 60 and all(r.holds == (r.doc_id % 2 == 1) for r in rows)
