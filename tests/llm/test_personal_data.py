import random
import re

import numpy as np

from parcelbook.llm.personal_data import Tagger, _digits, exact_spans, find_spans, fit, labelled_windows, luhn, masked, personal_data, train, windows


def plain_spans(text):
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(_digits(m[0])) <= 19 and luhn(_digits(m[0]))]
    return found + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(_digits(m[0])) <= 15]


def test_exact_spans_match_the_patterns():
    rng = random.Random(10)
    # made-up fragments of addresses and numbers
    parts = ["a@b.co", "@", ".", "-", " ", "x", "é", "+", "4539578763621486", "1.2.3.4", "256.1.1.1", "0012", "+49 (30) 1234-567", "(", "12", "b.c@d", "3.", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(9)))
        assert exact_spans(text) == plain_spans(text), text
    assert exact_spans("9" * 200_000 + "a" * 200_000) == []


def test_gradient_matches_differences():
    rng = np.random.default_rng(11)
    tagger, x, y = Tagger.new(1), rng.integers(1, 9, (6, 2)), rng.integers(0, 5, (6, 2))

    def likelihood():
        scores, _ = tagger.emissions(x)
        total = 0
        for n in range(2):
            a = scores[0, n]
            for s in scores[1:, n]:
                a = np.log(np.exp(a[:, None] + tagger.weights[4]).sum(0)) + s
            total += sum(scores[t, n, y[t, n]] for t in range(6)) + sum(tagger.weights[4][y[t, n], y[t + 1, n]] for t in range(5)) - np.log(np.exp(a).sum())
        return total / x.size

    for w, g in zip(tagger.weights, tagger.slopes(x, y), strict=True):
        at = tuple(rng.integers(0, s) for s in w.shape)
        for at in (at, (1, 1)):
            old = w[at]
            w[at] = old + 1e-5
            more = likelihood()
            w[at] = old - 1e-5
            less = likelihood()
            w[at] = old
            assert abs((more - less) / 2e-5 - g[at]) < 1e-6


def made_up(rng):
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    kinds = [f"{rng.choice('abc')}ox.{number(2)}@mail{number(1)}.example.com", f"10.{rng.randrange(256)}.3.{rng.randrange(256)}", f"+1 ({number(3)}) {number(3)}-{number(4)}", f"in {number(4)}", "page 12."]
    return " ".join(["the quiet river goes"] * rng.randrange(1, 9) + [rng.choice(kinds), "by the lamp"])


def test_the_tagger_learns_spans_and_keeps_exact_ones():
    rng = random.Random(12)
    tagger = fit([w for _ in range(600) for w in labelled_windows(made_up(rng))])
    good = total = 0
    for _ in range(100):
        text = made_up(rng)
        spans = find_spans([text], tagger)[0]
        assert [s[:3] for s in spans if s[3]] == exact_spans(text)
        for x, y in labelled_windows(text):
            tags = tagger.decode(x[:, None])[:, 0]
            good, total = good + (tags == y).sum(), total + len(y)
    assert good > 0.97 * total


def test_windows_cover_all_evidence():
    text = "x" * 100 + "1" * 300 + "y" * 500 + "@"
    held = {i for a, b in windows(text) for i in range(a, b)}
    assert set(range(76, 424)) <= held and {900} <= held and 600 not in held


def test_odd_rows(documents):
    docs = documents([(1, None), (2, ""), (3, "é a@b.co"), (None, "1.2.3.4"), (5, "z" * 100_000 + " 1.2.3.4")]).withColumnRenamed("lang", "spans")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.exact] for r in personal_data(docs, train(docs)).collect()}
    assert got == {1: [], 2: [], 3: [("email", 2, 8)], None: [("ip", 0, 7)], 5: [("ip", 100_001, 100_008)]}
    assert personal_data(docs.limit(0), train(docs.limit(0))).count() == 0
    spans = [{"kind": "card", "start": 2, "end": 6}, {"kind": "phone", "start": 4, "end": 8}, {"kind": "ip", "start": 9, "end": 10}]
    assert masked("ab123456c7d", spans) == "ab[CARD]c[IP]d"
