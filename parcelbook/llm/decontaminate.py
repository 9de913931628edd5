"""Documents that contain test items of a benchmark.

MinHash containment search over parts by size: an item whose n shingles should
stand to a share t in a document must share at least one of its
n - ceil(t * n) + 1 least shingle hashes with it. So each size of item has its
own sketch length, no true match is missed however long the document, and the
documents found are then checked by exact shingle containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelbook.llm.stored import stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BROADCAST_BYTES = 64 << 20


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of `size` consecutive words; a shorter text is one shingle, one without words has none.

    Words are letters and digits in lower case, so marks and spacing do not matter.
    """
    hashes = F.transform(_words(text), lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - size, F.lit(0)))
        return F.when(F.size(h) > 0, F.transform(starts, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(size))))).otherwise(F.array().cast("array<bigint>"))

    # inside a lambda the word hashes are a value; outside they would be computed anew for every shingle
    return F.get(F.transform(F.array(hashes), shingles), 0)


def _looked_up(shingles: DataFrame, table: DataFrame, row_bytes: int) -> DataFrame:
    """Shingles joined with a stored table, which is sent to all tasks only if it is small in bytes."""
    small = table.count() * row_bytes <= BROADCAST_BYTES
    return shingles.join(F.broadcast(table) if small else table, "shingle")


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, item_id, containment) for every document that holds an item.

    `docs` has (doc_id, text), `items` (item_id, text). Containment is the share of
    the item's different shingles that also stand in the document. Null and empty
    texts match nothing; an item of fewer than `shingle_words` words must stand in
    the document as a whole. Rows without an id are left out; a repeated id counts as
    one document or item.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    named = items.where("item_id IS NOT NULL").select("item_id", F.explode(shingle_hashes(F.col("text"), shingle_words)).alias("shingle"))
    sets = named.groupBy("item_id").agg(F.array_sort(F.collect_set("shingle")).alias("all")).withColumn("n", F.size("all"))
    needed = F.ceil(F.lit(containment) * F.col("n")).cast("int")
    length = F.size(_words(F.col("text")))
    # fewer than shingle_words rows
    shorter = [row[0] for row in items.select(length.alias("n")).where((F.col("n") > 0) & (F.col("n") < shingle_words)).distinct().collect()]
    every = F.explode(F.concat(*(shingle_hashes(F.col("text"), k) for k in [shingle_words, *shorter]))).alias("shingle")
    sketches = stored(sets.select(F.explode(F.slice("all", 1, F.col("n") - needed + 1)).alias("shingle")).distinct(), "sketches")
    full = stored(sets.select("item_id", "n", F.explode("all").alias("shingle")), "items")

    held = texts.select("doc_id", every)
    found = stored(_looked_up(held, sketches, 16).select("doc_id").distinct(), "candidates")
    held = texts.join(found, "doc_id").select("doc_id", every)
    shared = _looked_up(held, full, 40).select("doc_id", "item_id", "n", "shingle").distinct()
    return (
        shared.groupBy("doc_id", "item_id", "n").agg(F.count("*").alias("found")).where(F.col("found") >= needed)
        .select("doc_id", "item_id", (F.col("found") / F.col("n")).alias("containment"))
    )
