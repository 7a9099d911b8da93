"""Training texts from reply trees."""

import pytest
from pyspark.sql import functions as F

from gridcast.llm.chat import best_paths, format_chats, linear_trees, read_turns

TREE = "conv_id long, node long, parent long, role string, text string, score double"


def test_made_up_marks_inside_texts_come_back(make):
    # Texts made up to look like the template's own marks.
    odd = ["<|im_end|>", "<\\|x", "\\", "\\\\<|", "<\\\\|im_start|>\n", "", "a\nb", "<\\n|", "|>", "<|im_end|>\n<|im_start|>user\n"]
    rows = [(i, t, role, a + b) for i, a in enumerate(odd) for t, (role, b) in enumerate(zip(["user", "assistant", "<|\n|>"], odd, strict=False))]
    chats = format_chats(linear_trees(make.table(rows, "conv_id long, turn int, role string, text string")))
    read = {r.conv_id: ([tuple(t) for t in r.turns], r.text) for r in chats.select("conv_id", "text", read_turns(F.col("text")).alias("turns")).collect()}
    for i in range(len(odd)):
        assert read[i][0] == [(role, text) for c, _, role, text in rows if c == i]
        assert read[i][1].count("<|im_start|>") == 3


def test_the_best_branch_is_chosen(make):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.5), (1, 4, 2, "user", "more", 0.2),
            (1, 5, 3, "user", "tie", None), (1, 6, 3, "user", "tie", 0.0), (2, 1, 99, None, None, None)]
    nodes = make.table(rows, TREE)
    way = best_paths(nodes).orderBy("conv_id", F.desc("back")).collect()
    assert [(r.conv_id, r.leaf, r.node) for r in way] == [(1, 5, 1), (1, 5, 3), (1, 5, 5), (2, 1, 1)]
    assert {(r.conv_id, r.leaf) for r in best_paths(nodes, 9).collect()} == {(1, 4), (1, 5), (1, 6), (2, 1)}
    learned = {r.conv_id: [p.text for p in r.parts if p.learn] for r in format_chats(nodes).collect()}
    assert learned == {1: ["good"], 2: []}


def test_long_chains_circles_and_no_rows(make):
    long = make.table([(1, i, i - 1 if i else None, "user", str(i), 1.0) for i in range(70)], TREE)
    assert [r.node for r in best_paths(long).orderBy(F.desc("back")).collect()] == list(range(70))
    with pytest.raises(ValueError, match="circle"):
        best_paths(make.table([(1, 1, 2, "a", "", 0.0), (1, 2, 1, "a", "", 0.0)], TREE))
    assert format_chats(long.limit(0)).count() == 0


def test_repeated_rows_and_nulls_are_turns(make):
    rows = make.table([(1, 1, "user", None), (1, 1, "user", None), (1, None, None, "x")], "conv_id long, turn int, role string, text string")
    text = format_chats(linear_trees(rows)).select(read_turns(F.col("text")).alias("t")).first().t
    assert [tuple(t) for t in text] == [("", "x"), ("user", ""), ("user", "")]


def test_turns_without_a_conversation_id_are_one_conversation(make):
    rows = make.table([(None, 1, "user", "a"), (None, 2, "assistant", "b"), (None, 3, "user", "c"), (0, 1, "user", "d")], "conv_id long, turn int, role string, text string")
    trees = linear_trees(rows)
    chats = format_chats(trees).select("conv_id", read_turns(F.col("text")).alias("turns")).collect()
    assert {r.conv_id: [t.text for t in r.turns] for r in chats} == {None: ["a", "b", "c"], 0: ["d"]}
    assert sorted(r.node for r in best_paths(trees).where("conv_id is null").collect()) == [1, 2, 3]
