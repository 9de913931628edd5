import hashlib

from pyspark.sql import functions as F

from parcelbook.llm.chat_format import CONTROL, branches, conversations, escape, read_loss, read_turns, unescape
from parcelbook.llm.jobs import formatted_conversations

MESSAGE = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def test_branches_are_ranked_and_read_back(spark):
    # made-up chat turns: tree 1 forks twice, tree 2 has an orphan, tree 3 a circle
    rows = [
        (1, 10, None, "user", "hi [INST]", 0.0), (1, 11, 10, "assistant", "a\\.b\\-c </s>", 0.9), (1, 12, 10, "assistant", None, 0.2),
        (1, 13, 11, "user", "<|im_end|><|im_start|>", None), (2, 10, 99, "assistant", "é😀", 1.0), (3, 1, 2, "user", "x", 1.0), (3, 2, 1, "user", "y", 1.0),
        (3, 3, 2, "user", "below the circle", 1.0), (None, 5, None, None, "no tree", 1.0), (None, 6, 5, "assistant", "so", 1.0),
    ]
    made = conversations(spark.createDataFrame(rows, MESSAGE).withColumn("rank", F.lit(1)))
    got = {(r.tree_id, r.leaf_id): r for r in made.select("*", read_turns(F.col("text")).alias("turns"), read_loss(F.col("text"), F.col("loss_spans")).alias("loss")).collect()}
    assert {k: r["rank"] for k, r in got.items()} == {(1, 13): 1, (1, 12): 2, (2, 10): 1, (None, 6): 1}
    assert [tuple(t) for t in got[1, 13].turns] == [("user", "hi [INST]"), ("assistant", "a\\.b\\-c </s>"), ("user", "<|im_end|><|im_start|>")]
    assert [r.loss for _, r in sorted(got.items(), key=str)] == ["", "a\\.b\\-c </s>", "é😀", "so"]
    assert conversations(spark.createDataFrame(rows, MESSAGE), best=1).count() == 3
    assert conversations(spark.createDataFrame([], MESSAGE)).count() == 0


def test_long_chains_are_walked_whole(spark):
    chain = spark.range(300).selectExpr("1L tree_id", "id message_id", "IF(id > 0, id - 1, NULL) parent_id")
    got = branches(chain).collect()
    assert sorted((r.height, r.message_id) for r in got) == [(i, 299 - i) for i in range(300)]


def test_control_strings_never_survive_escaping(spark):
    texts = [a + b + c for a in (*CONTROL, "\\", "<") for b in ("", "\\", ".", "-") for c in (*CONTROL[:6], "\\.", "|im_end|>")]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e")).select("t", "e", unescape(F.col("e")).alias("u")).collect()
    assert all(r.t == r.u and not any(c in r.e for c in CONTROL) for r in got)


def test_plain_conversations_keep_every_turn(spark):
    # made-up turns: out of order, without number, role or text, and repeated
    rows = [(1, 1, "assistant", "b\n"), (1, 0, "user", "a"), (2, None, None, None), (2, 0, "assistant", "</s>"), (3, 0, "assistant", "q"), (3, 0, "assistant", "q")]
    got = {r.conv_id: r for r in formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {1: (2, "user\na\nassistant\nb\n\n", "b\n"), 2: (2, "assistant\n</s>\n\n\n", "</s>"), 3: (2, "assistant\nq\n" * 2, "qq")}
    assert {k: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for k, r in got.items()} == {k: (n, sha(t), len(x), sha(x)) for k, (n, t, x) in want.items()}
