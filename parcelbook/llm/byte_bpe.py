"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split into pieces (a word with its leading space, a number, a run of
signs or of white space) with array operations. The distinct pieces of a column
slice are encoded together: an index maps each merge rank to all its positions,
active ranks are applied in ascending order, and each merge updates the lists
of the pairs beside it.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.llm.words import slices, span_hashes, text_buffer

OTHER, LETTER, NUMBER, BLANK = range(4)
SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
KNOWN_PIECES = 300_000
ENCODE_BYTES = 2 << 20


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            a, b = ord(m[0][0]), ord(m[0][-1]) + 1
            kinds[a:b] = kind
    return kinds


def _byte_signs() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character: itself, or from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """Token bytes by id, merges as (left, right, result) in rank order, and special tokens by their text."""

    tokens: list[bytes]
    merges: np.ndarray
    special: dict[bytes, int]
    known: dict[bytes, bytes] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a tokenizer JSON file with a byte-level BPE model."""
        with open(path, encoding="utf-8") as f:
            said = json.load(f)
        signs, ids = _byte_signs(), said["model"]["vocab"]
        special = {t["content"].encode(): t["id"] for t in said["added_tokens"]}
        tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in ids.items():
            tokens[i] = bytes(signs[c] for c in token)
        for token, i in special.items():
            tokens[i] = token
        pairs = [m if isinstance(m, list) else m.split(" ") for m in said["model"]["merges"]]
        return cls(tokens, np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64), special)

    @cached_property
    def index(self) -> tuple[np.ndarray, dict[int, int], np.ndarray, np.ndarray]:
        """Ids of single bytes; ranks by pair; the pairs in ascending order and their ranks."""
        single = np.zeros(256, np.int64)
        for i, t in enumerate(self.tokens):
            if len(t) == 1:
                single[t[0]] = i
        codes = (self.merges[:, 0] << 32) | self.merges[:, 1]
        order = np.argsort(codes)
        return single, dict(zip(codes.tolist(), range(len(codes)), strict=True)), codes[order], order

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens, "merges": self.merges, "special": self.special, "known": {}}


def pieces(texts: pa.Array, special: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, the byte at which each piece begins, and the first piece of each text."""
    data, offsets = text_buffer(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    place = np.flatnonzero((data & 0xC0) != 0x80)
    edge = np.zeros(len(points) + 1, bool)
    edge[np.searchsorted(place, offsets)] = True
    raw, inner = data.tobytes(), []
    for token in special:
        at = raw.find(token)
        while at >= 0:
            if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(token) - 1, "right"):
                a, b = np.searchsorted(place, [at, at + len(token)])
                edge[[a, b]] = True
                inner.append((a + 1, b))
            at = raw.find(token, at + len(token))
    if not len(points):
        return data, np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = _kinds()[points]
    begin = edge[:-1].copy()
    begin[1:] |= kind[1:] != kind[:-1]
    # the last blank before a word stands alone, or opens the word if it is a space
    last = np.flatnonzero((kind[:-1] == BLANK) & (kind[1:] != BLANK) & ~edge[1:-1])
    begin[last] = True
    begin[last[points[last] == 32] + 1] = False
    # 's, 't, 're, 've, 'm, 'll and 'd are pieces where a piece begins with the apostrophe
    short = np.flatnonzero((points[:-1] == 39) & begin[:-1] & (kind[1:] == LETTER) & ~edge[1:-1])
    for suffix in SUFFIXES:
        fits = short[short + len(suffix) < len(points)]
        for i, c in enumerate(suffix, 1):
            fits = fits[(points[fits + i] == ord(c)) & ~edge[fits + i]]
        begin[fits + 1] = False
        after = fits + len(suffix) + 1
        begin[after[after < len(points)]] = True
    for a, b in inner:
        begin[a:b] = False
    starts = place[begin]
    return data, starts, np.searchsorted(starts, offsets)


def merge_pieces(found: list[bytes], vocabulary: Vocabulary) -> list[list[int]]:
    """Token ids of each piece."""
    single, rank_of, keys, order = vocabulary.index
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    flat = single[np.frombuffer(b"".join(found), np.uint8)]
    cut = np.cumsum(sizes)
    # a gap of -1 stands before, between and after pieces
    ids = np.full(len(flat) + len(found) + 1, -1, np.int64)
    ids[np.arange(len(flat)) + np.repeat(np.arange(len(found)), sizes) + 1] = flat
    codes = (ids[:-1] << 32) | ids[1:]
    slot = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
    hit = np.flatnonzero((keys[slot] == codes) & (ids[:-1] >= 0) & (ids[1:] >= 0))
    ranks = order[slot[hit]]
    by_rank = np.argsort(ranks, kind="stable")
    active, first = np.unique(ranks[by_rank], return_index=True)
    where = {int(r): p.tolist() for r, p in zip(active, np.split(hit[by_rank], first[1:]), strict=True)} if len(hit) else {}
    heap = list(where)
    heapq.heapify(heap)
    now, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    table = vocabulary.merges.tolist()
    while heap:
        rank = heapq.heappop(heap)
        a, b, made = table[rank]
        for i in sorted(where.pop(rank)):
            if now[i] != a or now[j := after[i]] != b:
                continue
            now[i], now[j] = made, -2
            after[i] = k = after[j]
            before[k] = i
            for left, code in ((before[i], (now[before[i]] << 32) | made), (i, (made << 32) | now[k])):
                r = rank_of.get(code)
                if r is not None:
                    if r not in where:
                        where[r] = []
                        heapq.heappush(heap, r)
                    where[r].append(left)
    final = np.array(now)
    bounds = np.concatenate(([0], cut)) + np.arange(len(found) + 1)
    return [[x for x in final[a + 1 : b].tolist() if x >= 0] for a, b in zip(bounds, bounds[1:], strict=False)]


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Token ids of each text."""
    data, starts, first = pieces(texts, vocabulary.special)
    ends = np.append(starts[1:], len(data))
    _, sample, which = np.unique(span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    distinct = [raw[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist(), strict=True)]
    known = vocabulary.known
    if len(known) > KNOWN_PIECES:  # encoded again when they come back
        known.clear()
    new = [p for p in distinct if p not in known and p not in vocabulary.special]
    if new:
        known.update((p, np.array(i, np.int32).tobytes()) for p, i in zip(new, merge_pieces(new, vocabulary), strict=True))
    ids = [known[p] if p in known else np.int32(vocabulary.special[p]).tobytes() for p in distinct]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), np.int32)
    at = np.cumsum(sizes) - sizes
    each = sizes[which]
    ends = np.cumsum(each)
    out = flat[np.arange(each.sum()) + np.repeat(at[which] - (ends - each), each)]
    return pa.LargeListArray.from_arrays(np.concatenate(([0], ends))[first], out).cast(pa.list_(pa.int32()))


_here: dict[str, Vocabulary] = {}


def _held(shared, name: str) -> Vocabulary:
    """One copy per worker, so that pieces encoded by one task serve the next."""
    if name not in _here:
        _here.clear()
        _here[name] = shared.value
    return _here[name]


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) per row: token ids of the whole text; a null text is empty.

    `vocabulary` is the path of a tokenizer JSON file. Texts of special tokens
    become those tokens, and no other token is added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", ENCODE_BYTES):
            yield pa.record_batch([batch.column(0), encode_texts(batch.column(1), _held(shared, vocabulary))], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of `encode` with their text, written from the ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token = _held(shared, vocabulary).tokens.__getitem__
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                texts = [b"".join(map(token, x.values.to_numpy().tolist())).decode(errors="replace") for x in part.column("ids")]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
