import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from parcelbook.llm.byte_bpe import Vocabulary, decode, default_vocabulary, encode, encode_texts


@pytest.fixture(scope="module")
def judge():
    return Tokenizer.from_file(default_vocabulary())


def test_every_code_point_encodes_like_the_public_library(judge):
    vocabulary = Vocabulary.read(default_vocabulary())
    texts = ["".join(f"a{chr(c)}{chr(c)} {chr(c)}1" for c in range(a, min(a + 512, 0x110000)) if not 0xD800 <= c < 0xE000) for a in range(0, 0x20000, 512)]
    got = encode_texts(pa.array(texts), vocabulary).to_pylist()
    assert got == [e.ids for e in judge.encode_batch(texts, add_special_tokens=False)]


def test_random_texts_round_trip(documents, judge):
    rng = random.Random(4)
    parts = ["'s", "'re", "'ll", "'", " ", "  ", "\n", "\t", " ", "the", " The", "Straße", "ñ", "12", "½", "٣", "!!", "<|endoftext|>", "<|endof", "text|>", "日本", "é", "\x1c", "\x85", "😀", "aaaaaaa", "d", "ve"]
    rows = [(i, "".join(rng.choices(parts, k=rng.choice([0, 1, 2, 8, 60])))) for i in range(500)]
    rows += [(900, None), (901, "ab" * 30_000), (902, " " * 5000), (903, "<|endoftext|>")]
    encoded = encode(documents(rows).withColumnRenamed("lang", "ids"), default_vocabulary())
    got = {r.doc_id: (list(r.ids), r.text) for r in decode(encoded, default_vocabulary()).collect()}
    texts = [t or "" for _, t in rows]
    want = judge.encode_batch(texts, add_special_tokens=False)
    for (i, _), text, e in zip(rows, texts, want, strict=True):
        assert got[i] == (e.ids, judge.decode(e.ids, skip_special_tokens=False)), text[:80]
        assert got[i][1] == text
    assert encode(documents([]), default_vocabulary()).count() == 0
