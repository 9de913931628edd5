"""Personal data in texts: mail addresses, IP addresses, card and phone numbers.

Exact patterns find the regular cases. A character-level bidirectional LSTM with
CRF transitions, trained on spans that the patterns label, adds cases that are
written differently. It reads overlapping windows around digits and @ signs,
without which none of the four kinds can stand, and each character takes its
label from the window in which it lies deepest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE, MARGIN = 96, 48, 24
HIDDEN, EMBEDDING = 12, 8
TRAINING_DOCS, TRAINING_WINDOWS, STEPS, BATCH = 6_000, 4_000, 250, 64
LEAST_DIGITS = {"email": 0, "ip": 4, "card": 13, "phone": 9}

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, as runs are taken whole.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
EVIDENCE = re.compile(r"[0-9@]")

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    values = [int(c) for c in reversed(digits)]
    return sum(values[::2] + [x * 2 - 9 * (x > 4) for x in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    after = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > after and LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            after = m.end()
            yield start, after
        else:
            after = at + 1
        at = text.find("@", after)


def exact_spans(text: str) -> list[Span]:
    """(kind, start, end) of all regular cases, by kind and start."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    return found + [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def windows(text: str) -> list[tuple[int, int]]:
    """Overlapping windows over the surroundings of all digits and @ signs."""
    zones: list[list[int]] = []
    for m in EVIDENCE.finditer(text):
        a, b = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if zones and a <= zones[-1][1]:
            zones[-1][1] = b
        else:
            zones.append([a, b])
    return [(s, min(s + WINDOW, b)) for a, b in zones for s in range(a, max(a + 1, b - WINDOW + STRIDE), STRIDE)]


SIGNS = " @.-+()_%/:,"


def classes(text: str) -> np.ndarray:
    """Class of each character: 0 is padding, then digits, letters, single signs and the rest."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    out = np.full(len(points), 4 + len(SIGNS), np.int64)
    out[(points >= 48) & (points < 58)] = 1
    out[((points >= 97) & (points < 123)) | (points > 127)] = 2
    out[(points >= 65) & (points < 91)] = 3
    for i, c in enumerate(SIGNS):
        out[points == ord(c)] = 4 + i
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _lstm(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states over time of x (time, rows, inputs); w maps (1, input, hidden) to four gates."""
    n, h = x.shape[1], w.shape[1] // 4
    state, cell, out, kept = np.zeros((n, h)), np.zeros((n, h)), [], []
    given = x @ w[1 : 1 + x.shape[2]] + w[0]
    for t in range(len(x)):
        z = given[t] + state @ w[1 + x.shape[2] :]
        gates, new = _sigmoid(z[:, : 3 * h]), np.tanh(z[:, 3 * h :])
        old_state, old = state, cell
        cell = gates[:, :h] * cell + gates[:, h : 2 * h] * new
        squashed = np.tanh(cell)
        state = gates[:, 2 * h :] * squashed
        out.append(state)
        kept.append((old_state, old, gates, new, squashed))
    return np.stack(out), kept


def _lstm_slopes(x: np.ndarray, w: np.ndarray, kept: list, up: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients for w and x, given those for the hidden states."""
    h, inputs = w.shape[1] // 4, x.shape[2]
    dw, dx = np.zeros_like(w), np.zeros_like(x)
    dstate, dcell = np.zeros_like(up[0]), np.zeros_like(up[0])
    for t in range(len(x) - 1, -1, -1):
        old_state, old, gates, new, squashed = kept[t]
        forget, enter, leave = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
        d = up[t] + dstate
        dcell = dcell + d * leave * (1 - squashed**2)
        dz = np.concatenate([dcell * old * forget * (1 - forget), dcell * new * enter * (1 - enter), d * squashed * leave * (1 - leave), dcell * enter * (1 - new**2)], 1)
        dw[0] += dz.sum(0)
        dw[1 : 1 + inputs] += x[t].T @ dz
        dw[1 + inputs :] += old_state.T @ dz
        dx[t], dstate, dcell = dz @ w[1 : 1 + inputs].T, dz @ w[1 + inputs :].T, dcell * forget
    return dw, dx


@dataclass
class Tagger:
    """Embedding of character classes, both LSTMs, the output layer, and CRF transitions between labels."""

    weights: list[np.ndarray]

    @classmethod
    def new(cls, seed: int = 0) -> Tagger:
        rng, tags = np.random.default_rng(seed), len(KINDS) + 1
        shapes = [(5 + len(SIGNS), EMBEDDING), (1 + EMBEDDING + HIDDEN, 4 * HIDDEN), (1 + EMBEDDING + HIDDEN, 4 * HIDDEN), (1 + 2 * HIDDEN, tags), (tags, tags)]
        return cls([rng.normal(0, 0.3, s) for s in shapes])

    def emissions(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Label scores (time, rows, labels) of character classes (time, rows)."""
        embedding, ahead, back, top, _ = self.weights
        inputs = embedding[x]
        one, kept_one = _lstm(inputs, ahead)
        two, kept_two = _lstm(inputs[::-1], back)
        both = np.concatenate([one, two[::-1]], 2)
        return both @ top[1:] + top[0], (inputs, kept_one, kept_two, both)

    def slopes(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean log-likelihood of labels y; padding (class 0) is labelled 0."""
        embedding, ahead, back, top, move = self.weights
        scores, (inputs, kept_one, kept_two, both) = self.emissions(x)
        emit, jump = np.exp(scores - scores.max(2, keepdims=True)), np.exp(move)
        a, b = emit.copy(), np.ones_like(emit)
        for t in range(len(x)):
            if t:
                a[t] *= a[t - 1] @ jump
            a[t] /= a[t].sum(1, keepdims=True)
        for t in range(len(x) - 2, -1, -1):
            b[t] = (emit[t + 1] * b[t + 1]) @ jump.T
            b[t] /= b[t].sum(1, keepdims=True)
        p = a * b / (a * b).sum(2, keepdims=True)
        pairs = a[:-1, :, :, None] * jump * (emit[1:] * b[1:])[:, :, None, :]
        dmove = -(pairs / pairs.sum((2, 3), keepdims=True)).sum((0, 1))
        np.add.at(dmove, (y[:-1], y[1:]), 1)
        d = (np.eye(p.shape[2])[y] - p) / x.size
        dboth = d @ top[1:].T
        dtop = np.concatenate([d.sum((0, 1))[None], np.einsum("tnh,tnk->hk", both, d)])
        dahead, dx_one = _lstm_slopes(inputs, ahead, kept_one, dboth[:, :, :HIDDEN])
        dback, dx_two = _lstm_slopes(inputs[::-1], back, kept_two, dboth[::-1, :, HIDDEN:])
        dembedding = np.zeros_like(embedding)
        np.add.at(dembedding, x, dx_one + dx_two[::-1])
        return [dembedding, dahead, dback, dtop, dmove / x.size]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest labels (time, rows), by the Viterbi algorithm."""
        scores, _ = self.emissions(x)
        move, best, came = self.weights[-1], scores[0], []
        for s in scores[1:]:
            way = best[:, :, None] + move
            came.append(way.argmax(1))
            best = way.max(1) + s
        tags, rows = [best.argmax(1)], np.arange(x.shape[1])
        for c in reversed(came):
            tags.append(c[rows, tags[-1]])
        return np.stack(tags[::-1])


def _padded(parts: list[np.ndarray]) -> np.ndarray:
    """Columns of equal height, filled with 0."""
    out = np.zeros((WINDOW, len(parts)), np.int64)
    for i, p in enumerate(parts):
        out[: len(p), i] = p
    return out


def labelled_windows(text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Character classes and labels of each window of a text, labelled by the exact patterns."""
    x, y = classes(text), np.zeros(len(text), np.int64)
    for kind, a, b in exact_spans(text):
        y[a:b] = kind + 1
    return [(x[a:b], y[a:b]) for a, b in windows(text)]


def fit(examples: list[tuple[np.ndarray, np.ndarray]], steps: int = STEPS, seed: int = 0) -> Tagger:
    """Train on labelled windows with Adam steps over random batches."""
    tagger, rng = Tagger.new(seed), np.random.default_rng(seed)
    mean, square = ([np.zeros_like(w) for w in tagger.weights] for _ in range(2))
    for i in range(1, steps + 1 if examples else 1):
        batch = [examples[j] for j in rng.integers(0, len(examples), BATCH)]
        slopes = tagger.slopes(_padded([x for x, _ in batch]), _padded([y for _, y in batch]))
        for w, g, m, s in zip(tagger.weights, slopes, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w += 0.02 * (m / (1 - 0.9**i)) / (np.sqrt(s / (1 - 0.99**i)) + 1e-8)
    return tagger


def train(docs: DataFrame, most_docs: int = TRAINING_DOCS, most_windows: int = TRAINING_WINDOWS) -> Tagger:
    """Train on windows of at most `most_docs` documents, chosen by a hash of their id."""
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    ids = rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [w for t in batch.column(0) for w in labelled_windows(str(t))]
            yield pa.record_batch([pa.array([x.tolist() for x, _ in found], pa.list_(pa.int64())), pa.array([y.tolist() for _, y in found], pa.list_(pa.int64()))], ["x", "y"])

    # at most most_docs ids are broadcast
    chosen = rows.join(F.broadcast(ids), "doc_id").select("text").mapInArrow(run, "x array<long>, y array<long>")
    found = chosen.orderBy(F.xxhash64("x"), "x").limit(most_windows).toPandas()
    return fit([(np.asarray(x), np.asarray(y)) for x, y in zip(found["x"], found["y"], strict=True)])


def _added(text: str, tags: np.ndarray, covered: np.ndarray, offset: int) -> Iterator[Span]:
    """Runs of one label that touch no exact span and hold what their kind needs."""
    cut = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    for a, b in zip(cut, cut[1:], strict=False):
        if tags[a] and not covered[a:b].any():
            piece = text[a:b]
            a, b = a + len(piece) - len(piece.lstrip()), a + len(piece.rstrip())
            kind, piece = int(tags[a]) - 1, text[a:b]
            digits = _digits(piece)
            if "@" in piece if kind == 0 else len(digits) >= LEAST_DIGITS[KINDS[kind]] and (KINDS[kind] != "card" or luhn(digits)):
                yield kind, int(a) + offset, int(b) + offset


def find_spans(texts: list[str], tagger: Tagger, batch: int = 1024) -> list[list[tuple[int, int, int, bool]]]:
    """(kind, start, end, exact) of all personal data in each text, by kind and start."""
    out, tasks = [], []
    for i, text in enumerate(texts):
        out.append([(*s, True) for s in exact_spans(text)] if EVIDENCE.search(text) else [])
        tasks += [(i, a, b) for a, b in windows(text)]
    zones: dict[int, list] = {}
    for at in range(0, len(tasks), batch):
        part = tasks[at : at + batch]
        tags = tagger.decode(_padded([classes(texts[i][a:b]) for i, a, b in part]))
        for j, (i, a, b) in enumerate(part):
            zone = zones.setdefault(i, [])
            if zone and a < zone[-1][1]:  # the overlap is split in its middle
                middle = (a + zone[-1][1]) // 2
                zone[-1][2] = np.concatenate([zone[-1][2][: middle - zone[-1][0]], tags[middle - a : b - a, j]])
                zone[-1][1] = b
            else:
                zone.append([a, b, tags[: b - a, j]])
    for i, found in zones.items():
        exact = sorted((a, b) for _, a, b, _ in out[i])
        for a, b, tags in found:
            covered = np.zeros(b - a, bool)
            for s, e in exact:
                if s < b and e > a:
                    covered[max(0, s - a) : e - a] = True
            out[i] += [(*s, False) for s in _added(texts[i][a:b], tags, covered, a)]
        out[i].sort()
    return out


SPANS = "array<struct<kind:string,start:long,end:long,exact:boolean>>"


def personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """All columns and `spans`: kind, start, end (code points, end exclusive), and if an exact pattern matched.

    A null text has no spans. An existing column `spans` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "exact": pa.bool_()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = find_spans([t or "" for t in batch.column("text").to_pylist()], shared.value)
            spans = pa.array([[dict(zip(("kind", "start", "end", "exact"), (KINDS[k], a, b, e), strict=True)) for k, a, b, e in row] for row in found], kind)
            yield pa.record_batch([*batch.columns, spans], [*batch.schema.names, "spans"])

    rows = docs.drop("spans")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{schema}, spans {SPANS}")


def masked(text: str, spans: list[dict]) -> str:
    """The text with `[EMAIL]`, `[IP]`, `[CARD]` or `[PHONE]` for each span; overlapping ones become one mark."""
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= at:
            out += [text[at : s["start"]], f"[{s['kind'].upper()}]"]
        at = max(at, s["end"])
    return "".join([*out, text[at:]])


def mask(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """The same rows with all personal data in `text` replaced by marks; a null text stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            found = find_spans([t or "" for t in texts], shared.value)
            out = [masked(t, [{"kind": KINDS[k], "start": a, "end": b} for k, a, b, _ in row]) if row else t for t, row in zip(texts, found, strict=True)]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(out, pa.string()))

    return docs.mapInArrow(run, docs.schema)
