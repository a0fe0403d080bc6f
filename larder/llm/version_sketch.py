"""Document fingerprints that recover what differs between two versions.

A text is cut into paragraphs, and these further at marks that end a clause.
A clause that is still long is cut after certain bytes, so that in any script,
with or without spaces, an edit changes only the pieces near it.
The fingerprint is an invertible Bloom lookup table of the pieces' digests:
each digest is added to three cells, which keep a count, the XOR of their
digests and the XOR of their check values. Subtracting two tables cancels the
pieces that both texts have. A cell left with one digest gives it away; taking
that digest out of its other cells uncovers more, until nothing is left.

A fingerprint has room for a few differences. Where that is too little, the
pieces go into a larger table, with a block of cells for every few digests.
Its blocks are rows, so a very long text makes more rows but no larger ones.
All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.corpus import read_documents
from larder.operators.ranking import global_positions
from larder.session import new_run_folder

PIECE_END = r"\n+|(?<=[.,;:!?|])\s+"
#: Bytes up to which a clause stays whole.
SHORT_PIECE = 64
_CUT_AFTER = "".join(rf"\x{byte:02x}" for byte in range(7, 256, 16))  # g, w and 7, and some bytes of any other script
#: A piece of a long clause ends with the first such byte after its 64th, or else after 128 bytes.
LONG_PIECE = rf"(?s).{{{SHORT_PIECE}}}[^{_CUT_AFTER}]{{0,{SHORT_PIECE - 1}}}+.?|.+"
#: A fingerprint has three parts of 4 cells; a block of the larger table, three of 4096.
FINGERPRINT_BITS = 2
BLOCK_BITS = 12
BLOCK_DIGESTS = 6
MOST_PEELED = 40
#: Text bytes whose pieces are compared in one task.
TASK_BYTES = 4 << 20


def piece_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's pieces."""
    pieces = F.filter(F.split(text, PIECE_END), lambda p: p != "")

    def cut(piece: Column) -> Column:
        as_bytes = F.decode(piece.cast("binary"), "ISO-8859-1")  # one character for each byte
        return F.regexp_extract_all(as_bytes, F.lit(LONG_PIECE), F.lit(0))

    shorter = F.flatten(F.transform(pieces, lambda p: F.when(F.octet_length(p) > SHORT_PIECE, cut(p)).otherwise(F.array(p))))
    return F.array_distinct(F.transform(shorter, lambda p: F.xxhash64(p)))


def _places(check: Column, bits: int) -> Column:
    """The cells of a digest, one in each part, from its check value."""
    part = 1 << bits
    return F.array(*[(F.shiftright(check, bits * k).bitwiseAND(F.lit(part - 1)) + k * part).cast("int") for k in range(3)])


def _cell(place: Column, n: Column, digest: Column, check: Column) -> Column:
    return F.struct(place.cast("int").alias("place"), n.cast("int").alias("n"), digest.alias("digest"), check.alias("check"))


def _used(cell: Column) -> Column:
    return (cell.n != 0) | (cell.digest != 0) | (cell.check != 0)


def _pure(cell: Column) -> Column:
    return (F.abs(cell.n) == 1) & (F.xxhash64(cell.digest) == cell.check)


def fingerprint_cells(digests: Column) -> Column:
    """The cells of a fingerprint, in order."""
    marked = F.transform(digests, lambda d: F.struct(d.alias("digest"), F.xxhash64(d).alias("check")))

    def fill(place: int) -> Column:
        part, own = divmod(place, 1 << FINGERPRINT_BITS)
        inside = F.filter(marked, lambda m: F.shiftright(m.check, FINGERPRINT_BITS * part).bitwiseAND(F.lit((1 << FINGERPRINT_BITS) - 1)) == own)
        empty = _cell(F.lit(place), F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))
        return F.aggregate(inside, empty, lambda c, m: _cell(c.place, c.n + 1, c.digest.bitwiseXOR(m.digest), c.check.bitwiseXOR(m.check)))

    return F.array(*[fill(place) for place in range(3 << FINGERPRINT_BITS)])


def fingerprint_text(cells: Column) -> Column:
    """A fingerprint as a string: count, digest and check of every cell in hexadecimal."""
    return F.lower(F.array_join(F.transform(cells, lambda c: F.concat_ws(".", F.hex(c.n), F.hex(c.digest), F.hex(c.check))), "-"))


def subtract(left: Column, right: Column) -> Column:
    """The cells that differ between two fingerprints."""
    return F.filter(
        F.zip_with(left, right, lambda a, b: _cell(a.place, a.n - b.n, a.digest.bitwiseXOR(b.digest), a.check.bitwiseXOR(b.check))), _used
    )


def peel(cells: Column, bits: int, most: int) -> Column:
    """The differing digests that the cells hold; null if they do not resolve."""

    def step(state: Column, _: Column) -> Column:
        pure = F.get(F.filter(state.cells, _pure), F.lit(0))
        rest = F.transform(state.cells, lambda c: F.when(
            F.array_contains(_places(pure.check, bits), c.place),
            _cell(c.place, c.n - pure.n, c.digest.bitwiseXOR(pure.digest), c.check.bitwiseXOR(pure.check)),
        ).otherwise(c))
        taken = F.struct(F.filter(rest, _used).alias("cells"), F.array_append(state.found, pure.digest).alias("found"))
        return F.when(pure.isNull(), state).otherwise(taken)

    start = F.struct(cells.alias("cells"), F.expr("cast(array() as array<bigint>)").alias("found"))
    peeled = F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, step, lambda s: F.when(F.size(s.cells) == 0, s.found))
    # Where every digest is alone in its cells, one look is enough.
    single = F.array_distinct(F.transform(cells, lambda c: c.digest))
    return F.when(F.forall(cells, _pure), single).otherwise(peeled)


def likeness(left: Column, right: Column, differences: Column) -> Column:
    """Share of the pieces of two texts that both have; 1 if neither has any."""
    sizes = F.size(left) + F.size(right)
    return F.when(sizes == 0, F.lit(1.0)).otherwise((sizes - differences) / (sizes + differences))


def compare_digests(rows: DataFrame, key: list[str], versions: dict[str, str]) -> DataFrame:
    """Add the likeness of each version's fingerprint to the text's.

    ``rows`` has one row for each ``key``, ``digests`` and ``<version>_digests``
    for each of the ``versions``, which map a version to the name of its
    likeness. ``cells`` and ``<version>_cells`` are added as well. Where a
    fingerprint does not resolve, the pieces of that pair alone go into the
    larger table.

    A row's columns travel beside its pieces as one more entry, so that nothing
    is joined back. Rows partitioned by ``key`` stay where they are.
    """
    rows = rows.withColumn("cells", fingerprint_cells(F.col("digests")))
    for version in versions:
        rows = rows.withColumn(f"{version}_cells", fingerprint_cells(F.col(f"{version}_digests")))
    for version in versions:
        left = peel(subtract(F.col("cells"), F.col(f"{version}_cells")), FINGERPRINT_BITS, 3 << FINGERPRINT_BITS)
        rows = rows.withColumn(f"{version}_few", F.when(left.isNotNull(), F.size(left)))
    kept = [c for c in rows.columns if c not in key]

    def signed(side: str, sign: int, version: int, blocks: Column) -> Column:
        return F.transform(side, lambda d: F.struct(F.lit(version).alias("version"), blocks.alias("blocks"), d.alias("digest"), F.lit(sign).alias("sign")))

    entries = [F.array(F.struct(F.lit(-1).alias("version"), F.lit(1).cast("long").alias("blocks"), F.lit(0).cast("long").alias("digest"), F.lit(0).alias("sign")))]
    for k, version in enumerate(versions):
        blocks = F.floor((F.size("digests") + F.size(f"{version}_digests")) / BLOCK_DIGESTS) + 1
        both = F.concat(signed("digests", 1, k, blocks), signed(f"{version}_digests", -1, k, blocks))
        entries.append(F.when(F.col(f"{version}_few").isNull(), both).otherwise(F.slice(both, 1, 0)))
    pieces = rows.select(*key, F.struct(*kept).alias("row"), F.explode(F.concat(*entries)).alias("piece"))
    cells = (
        pieces.select(*key, F.when(F.col("piece.version") < 0, F.col("row")).alias("row"), "piece.*", F.xxhash64("piece.digest").alias("check"))
        .select(*key, "row", "version", F.pmod(F.shiftright("check", 3 * BLOCK_BITS), "blocks").alias("block"), "digest", "sign", "check", F.explode(_places(F.col("check"), BLOCK_BITS)).alias("place"))
        .groupBy(*key, "row", "version", "block", "place")
        .agg(F.sum("sign").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))
    )
    used = F.when(_used(F.struct("n", "digest", "check")), _cell(F.col("place"), F.col("n"), F.col("digest"), F.col("check")))
    found = cells.groupBy(*key, "row", "version", "block").agg(F.collect_list(used).alias("cells")).select(
        *key, "row", "version", F.when(F.col("version") >= 0, F.coalesce(F.size(peel(F.col("cells"), BLOCK_BITS, MOST_PEELED)), F.lit(-1))).alias("found")
    )
    summed = found.groupBy(*key).agg(
        F.first("row", ignorenulls=True).alias("row"),
        *[F.sum(F.when(F.col("version") == k, F.col("found"))).alias(f"{v}_many") for k, v in enumerate(versions)],
        *[F.min(F.when(F.col("version") == k, F.col("found"))).alias(f"{v}_least") for k, v in enumerate(versions)],
    )
    out = summed.select(*key, "row.*", *[f"{v}_{end}" for v in versions for end in ("many", "least")])
    for version, name in versions.items():
        right = F.col(f"{version}_digests")
        # About once in a million pairs a block of the larger table does not resolve either.
        direct = F.size(F.array_except("digests", right)) + F.size(F.array_except(right, F.col("digests")))
        many = F.when(F.col(f"{version}_least") >= 0, F.col(f"{version}_many"))
        out = out.withColumn(name, likeness(F.col("digests"), right, F.coalesce(f"{version}_few", many, direct)))
    return out.drop(*[f"{v}_{end}" for v in versions for end in ("few", "many", "least")])


def compare_versions(texts: DataFrame, versions: dict[str, str]) -> DataFrame:
    """Compare a text with other versions of it.

    ``texts`` has doc_id (unique), text and a text column for each of the
    ``versions``, which map that column to the name of its likeness. The rows
    come back with ``digests`` and ``cells`` for the text, ``<column>_digests``
    and ``<column>_cells`` for each version, and the likenesses, 0 to 1, but
    without the texts. Nulls count as empty.
    """
    digests = [piece_digests(F.coalesce(c, F.lit(""))).alias(name) for c, name in [("text", "digests"), *[(c, f"{c}_digests") for c in versions]]]
    return compare_digests(texts.select("doc_id", *digests), ["doc_id"], versions)


def with_next_text(documents: DataFrame, partitions: int) -> DataFrame:
    """Every different row (doc_id, text) with what it needs of the next one.

    Rows are ordered by descending id, then by a hash of the text; those
    without an id come last, and after the last row comes the first. Returns
    doc_id, mark (the hash), copies (how many equal rows there are), text,
    digests, next_start (the next text's first characters, a third as many as
    this text has) and next_digests. A null text counts as empty. Each text
    is digested once, and of the next text only the start moves.
    """
    spark = documents.sparkSession
    marked = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("mark", F.xxhash64("doc_id", "text"))
    ids = marked.groupBy("doc_id", "mark").agg(F.first(F.floor(F.length("text") / 3)).alias("cut"))
    ids = global_positions(ids, [F.desc_nulls_last("doc_id"), F.col("mark")], new_run_folder(spark, "document-order"))
    total = max(ids.count(), 1)
    order = ids.select(F.col("mark").alias("owner"), "cut", F.pmod(F.col("_pos") + 1, F.lit(total)).alias("_pos")).join(ids.select("mark", "_pos"), "_pos").drop("_pos")
    texts = (
        marked.withColumn("digests", piece_digests(F.col("text"))).repartition(partitions, "mark")
        .groupBy("mark").agg(F.first(F.struct("doc_id", "text", "digests")).alias("row"), F.count("*").alias("copies"))
    )
    following = texts.join(order, "mark").select(
        F.col("owner").alias("mark"), F.substring(F.col("row.text"), F.lit(1), F.col("cut").cast("int")).alias("next_start"), F.col("row.digests").alias("next_digests")
    )
    return texts.join(following.repartition(partitions, "mark"), "mark").select("row.*", "mark", "copies", "next_start", "next_digests")


def document_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a version of it whose last third comes from the next one."""
    return edited_versions(read_documents(spark, tables_dir))


def edited_versions(documents: DataFrame) -> DataFrame:
    """One row per input row: its fingerprint, that of its edited text, and their likeness.

    The edited text has its last third replaced by the start of the next row's
    text. Equal rows get equal results. An empty table gives no rows.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    left = (F.length("text") - F.floor(F.length("text") / 3)).cast("int")
    rows = with_next_text(documents, max(8, size // TASK_BYTES)).withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), left), "next_start"))
    rows = rows.select(
        "mark", "doc_id", "copies", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "digests", piece_digests(F.col("edited")).alias("edited_digests"), "next_digests",
    )
    compared = compare_digests(rows, ["mark"], {"edited": "near_edited", "next": "near_next"}).select(
        "doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("cells")).alias("fingerprint"),
        fingerprint_text(F.col("edited_cells")).alias("edited_fingerprint"), "near_edited", "near_next", "copies",
    )
    return compared.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copy", "copies")
