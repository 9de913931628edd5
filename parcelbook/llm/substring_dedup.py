"""Removal of word passages that already occur earlier in a corpus.

The corpus is read as a de Bruijn graph: every window of `window` words is an
edge. Consecutive windows with the same least seed (a hash of `SEED_WORDS`
words) form a path without branches and are compacted into one segment, so
equal passages give equal segments wherever they stand. Segments are joined on
their content; only where paths branch, at the ends of shared passages, are
single windows compared. Source coordinates then tell which span came first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.llm.stored import stored
from parcelbook.llm.words import Words, slices, span_hashes, words

WINDOW = 20
SEED_WORDS = 6
_WORD_BASE = np.uint64(0xA24BAED4963EE407)
_CHECK_BASE = np.uint64(0x9FB21C651E98DF25)
# A place packs a segment's first word, its number of windows (fewer than 2 ** 30, as a text has at most
# 2 GB), and a last bit that says whether a seed stands twice in it, so that it may repeat itself.
BITS = 31
_COUNT = (1 << BITS) - 1


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbours."""
    have = 1
    while have * 2 <= width:
        x, have = np.minimum(x[:-have], x[have:]), have * 2
    rest = width - have
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def segments(found: Words, hashes: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Runs of windows with one least seed: seed, first word, number of windows, and if a seed stands twice."""
    n = len(hashes)
    if n < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(n - SEED_WORDS + 1)
    seeds = span_hashes(hashes, at, at + SEED_WORDS, _WORD_BASE)
    least = _sliding_min(seeds, window - SEED_WORDS + 1)
    whole = np.ones(n - window + 1, bool)
    for back in range(1, window):  # windows that begin so few words before the next text are no windows
        ends = found.first[1:-1] - back
        whole[ends[(ends >= 0) & (ends < len(whole))]] = False
    begin = whole.copy()
    begin[1:] &= ~whole[:-1] | (least[1:] != least[:-1])
    cut = np.flatnonzero(begin)
    stop = np.concatenate((~whole | begin, [True]))
    after = np.flatnonzero(stop)
    ends = after[np.searchsorted(after, cut, "right")]
    twin = np.zeros(len(seeds) + 1, np.int64)
    for apart in range(1, min(len(seeds), window - SEED_WORDS + 2)):
        twin[1:-apart] |= seeds[:-apart] == seeds[apart:]
    twins = np.cumsum(twin)
    return least[cut], cut, ends - cut, (twins[ends + window - SEED_WORDS] > twins[cut]).astype(np.int64)


def _segment_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = words(batch.column("text"))
            hashes = found.hashes()
            seed, cut, length, twice = segments(found, hashes, window)
            text = np.searchsorted(found.first, cut, "right") - 1
            body = span_hashes(hashes, cut, cut + length + window - 1, _CHECK_BASE)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[text] if len(cut) else np.zeros(0, np.int64)
            place = ((cut - found.first[text]) << BITS) | (length << 1) | twice
            yield pa.record_batch([pa.array(seed.view(np.int64)), pa.array(body.view(np.int64)), pa.array(ids), pa.array(place)], ["seed", "body", "doc_id", "place"])

    return run


def _window_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = words(batch.column("text"))
            hashes = found.hashes()
            places = batch.column("places")
            counts = np.diff(places.offsets.to_numpy())
            place = places.flatten().to_numpy(zero_copy_only=False)
            length = (place & _COUNT) >> 1
            text = np.repeat(np.repeat(np.arange(len(counts)), counts), length)
            within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            start = np.repeat(place >> BITS, length) + within
            at = start + found.first[text]
            one, two = (span_hashes(hashes, at, at + window, b).view(np.int64) for b in (_WORD_BASE, _CHECK_BASE))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[text]
            yield pa.record_batch([pa.array(one), pa.array(two), pa.array(ids), pa.array((start << BITS) | 2)], ["seed", "body", "doc_id", "place"])

    return run


_ROW = "seed long, body long, doc_id long, place long"


def _later(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """Places whose content also stands at an earlier one."""
    again = firsts.where("n > 1").select("seed", "body", "first")
    return rows.join(again, ["seed", "body"]).where("struct(doc_id, place) > first").select("doc_id", "place")


def _firsts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("seed", "body").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))


def _kept(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, totals, gone, texts = batch.column("doc_id"), [], [], []
            for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
                found = str(text).encode().split()
                total, removed = len(found), 0
                if places.is_valid:
                    place = places.values.to_numpy(zero_copy_only=False)
                    start, length = place >> BITS, ((place & _COUNT) >> 1) + window - 1
                    cover = np.zeros(total + 1, np.int64)
                    np.add.at(cover, start, 1)
                    np.add.at(cover, start + length, -1)
                    keep = np.cumsum(cover[:-1]) == 0
                    removed = total - int(keep.sum())
                    found = [found[i] for i in np.flatnonzero(keep).tolist()]
                totals.append(total)
                gone.append(removed)
                texts.append(b" ".join(found).decode())
            yield pa.record_batch([ids, pa.array(totals, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, text) per document, without repeated passages.

    A word goes if some `window` consecutive words that cover it also start
    earlier: in a document with a smaller id, or sooner in the same one. All
    windows are judged on the input texts. `text` joins the kept words with
    single spaces. A null text is empty; rows without an id are left out. Ids
    are taken as unique: rows that share an id count as one place.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = texts.mapInArrow(_segment_rows(window), _ROW)
    twice = F.max(F.col("place").bitwiseAND(F.lit(1))).alias("twice")
    shared = rows.groupBy("seed").agg(F.count("*").alias("n"), twice).where("n > 1 OR twice = 1").select("seed")
    rows = stored(rows.join(shared, "seed", "left_semi"), "segments")

    firsts = stored(_firsts(rows), "segments")
    twice = F.max(F.col("first.place").bitwiseAND(F.lit(1))).alias("twice")
    branching = firsts.groupBy("seed").agg(F.count("*").alias("paths"), twice).where("paths > 1 OR twice = 1").select("seed")
    open_places = firsts.join(branching, "seed", "left_semi").groupBy("first.doc_id").agg(F.collect_list("first.place").alias("places"))
    windows = stored(texts.join(open_places, "doc_id").mapInArrow(_window_rows(window), _ROW), "windows")

    repeats = _later(rows, firsts).union(_later(windows, _firsts(windows)))
    places = repeats.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    return texts.join(places, "doc_id", "left").mapInArrow(_kept(window), "doc_id long, n_words long, n_removed long, text string")


