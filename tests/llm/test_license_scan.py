import random
import re

from parcelbook.llm.license_scan import PHRASES, notices_found, scan

DOCS = "doc_id long, text string, share string, label string"  # extra columns with names that the scan uses itself


def by_hand(text):
    """Words and places of the exact phrases, word by word."""
    words = re.findall(r"[a-z0-9\u0080-\U0010ffff]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    at = sorted((i, label) for label, phrase in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
    return len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({label for _, label in at}))


def test_phrases_are_found_like_word_by_word(spark):
    chance = random.Random(3)
    pieces = ["gnu", "General", "PUBLIC", "license", "mit", "MIT License", "cc-by", "cc", "by", "apache", "é", "GNU general public license", "\n", "0"]
    texts = [" ".join(chance.choices(pieces, k=chance.randrange(60))) for _ in range(150)]
    texts += [None, "", "mit", "MİT license", "\x00mit\x7flicense", "mit license " * 30_000, "cc by cc by cc by"]
    rows = [(i, t, "s", "l") for i, t in enumerate(texts)] + [(7, texts[7], "s", "l"), (7, "cc by", "s", "l"), (None, "mit license", None, None)]
    got = sorted((tuple(r)[:6] for r in scan(spark.createDataFrame(rows, DOCS)).collect()), key=repr)
    assert got == sorted(((i, *by_hand(t)) for i, t, *_ in rows), key=repr)


def test_a_changed_notice_is_found_on_neighbouring_diagonals(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    words = notice.split()
    changed = " ".join([*words[:9], "natural", *words[9:15], *words[16:]])  # a word put in, another left out
    half = " ".join(words[: len(words) // 2])
    scattered = " and so on and so forth ".join(" ".join(words[i : i + 3]) for i in range(0, len(words), 3))
    docs = spark.createDataFrame([(1, notice, "", ""), (2, "So: " + changed, "", ""), (3, half, "", ""), (4, scattered, "", "")], DOCS)
    found = {r.doc_id: r for r in scan(docs).collect()}
    assert [found[i].labels for i in (1, 2, 3, 4)] == ["mit", "mit", "", ""]
    assert found[1].score == 1 > found[2].score >= 0.8 and found[3].score == 0
    assert found[2].n_base == 0 and found[2].base_labels == "" and found[2].first_word is None
    assert [(r.start, r.length) for r in notices_found(docs).where("doc_id = 2").collect()] == [(1, len(words))]


def test_an_empty_table_gives_no_rows(spark):
    assert scan(spark.createDataFrame([], DOCS)).count() == 0
