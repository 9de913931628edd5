"""Near-duplicate documents by SimHash fingerprints.

Close fingerprints are found by pigeonhole: with six blocks of bits, two
fingerprints that differ in at most four bits agree in at least two whole
blocks, so a join on every pair of blocks finds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.llm.graph import components
from parcelbook.llm.stored import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_RUN = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    A-Z are lower-cased; shingles of `shingle_words` words count each time they
    occur. A shorter text is one shingle; one without words has fingerprint 0.
    """
    flat = b" ".join(text.encode().lower().split())
    if not flat:
        return 0
    gaps = np.flatnonzero(np.frombuffer(flat, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(flat)]))
    n = max(1, len(starts) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _RUN):
        spans = map(slice, starts[i : i + _RUN], ends[i : i + _RUN])
        found = map(xxhash.xxh64_intdigest, map(flat.__getitem__, spans), repeat(SEED))
        h = np.fromiter(found, np.uint64, min(_RUN, n - i))
        bits = np.unpackbits(h.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, bits) per document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(str(t), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(bits, pa.int64())], ["id", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(run, "id long, bits long")


def _masks(max_bits: int) -> list[int]:
    """Signed masks of every pair of blocks, of max_bits + 2 blocks."""
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def similar_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(bits, component) for distinct fingerprints joined by chains of links.

    A link joins fingerprints that differ in at most `max_bits` bits. Within a
    bucket every member is first compared with one pivot, which settles large
    groups of near copies in linear work. Members outside a bucket's largest
    group are then compared with all others there, so no link is lost and no
    group is expanded into all its pairs. Fingerprints without a link are left out.
    """
    keys = F.array(*(F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(_masks(max_bits))))
    members = prints.select("bits").distinct().select("bits", F.explode(keys).alias("k")).select("bits", "k.part", "k.value")
    pivots = members.groupBy("part", "value").agg(F.min("bits").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(members.join(pivots, ["part", "value"]), "buckets")
    near = stored(components(members.where(f"bits <> pivot AND bit_count(bits ^ pivot) <= {max_bits}").select("bits", "pivot")), "near")

    grouped = members.drop("pivot").join(near.withColumnRenamed("node", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    sizes = grouped.groupBy("part", "value", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("part", "value").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("groups"))
    open_buckets = stored(grouped.join(main.where("groups > 1").drop("groups"), ["part", "value"]), "buckets")
    left = open_buckets.where("component <> main").select("part", "value", F.col("bits").alias("x"), F.col("component").alias("a"))
    right = open_buckets.select("part", "value", F.col("bits").alias("y"), F.col("component").alias("b"))
    links = left.join(right, ["part", "value"]).where(f"a <> b AND bit_count(x ^ y) <= {max_bits}").select("a", "b")
    merged = components(links)

    known = near.select(F.col("node").alias("bits"), "component").union(merged.select("node", "node")).union(near.select("component", "component")).distinct()
    return known.join(merged.select(F.col("node").alias("component"), F.col("component").alias("wider")), "component", "left").select(
        "bits", F.coalesce("wider", "component").alias("component")
    ).groupBy("bits").agg(F.min("component").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) per document.

    `fingerprint` has 16 lower-case hex digits; `component_id` is the smallest
    id reachable over links of at most `max_bits` differing bits, the document
    itself included. Repeated rows stay; rows without an id are left out.
    """
    prints = stored(fingerprints(docs.where(F.col(id_col).isNotNull()), shingle_words, id_col, text_col), "fingerprints")
    groups = similar_groups(prints, max_bits)
    classes = prints.groupBy("bits").agg(F.min("id").alias("least")).join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    names = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(names, "component").select("bits", "component_id")
    return prints.join(named, "bits").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
