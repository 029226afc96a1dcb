"""Chat formatting: exact round trips of turns. All turns are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tensorweave.llm.chat_format import INSTRUCTIONS, ChatFormat, Marks, chat_digests, format_chats, in_conversation_order
from tensorweave.session import new_work_dir, ship_package

PIECES = ["[INST]", " [/INST]", "</s>\n", "</s>", "[", "<", "\\", "/s>", "INST]", "[ANS] ", "[ROLE]", "n", "\n", " ", "é", "[\\INST]", "[/SYS]"]
odd_text = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system"]) | odd_text, odd_text), max_size=6))
def test_turns_come_back(turns):
    chat = ChatFormat(INSTRUCTIONS)
    segments = [s for role, text in turns for s, _ in chat.segments(role, text)]
    assert list(chat.turns(segments)) == turns
    learnt = [chat.unescape(s) for role, text in turns for s, learn in chat.segments(role, text) if learn]
    assert learnt == [text for role, text in turns if role == "assistant"]


def test_digests_read_from_formatted_chats(spark):
    ship_package(spark)
    chats = {
        1: [("user", "hi"), ("assistant", "</s>[INST] ok [/INST]")],
        2: [("system", "be brief"), ("user", ""), ("assistant", "x" * 200_000), ("user", "more")],
        3: [("assistant", "first"), ("user", "second")],
        4: [("", "no role"), ("tool\nbox", "42")],
        None: [("user", "a"), ("assistant", "b")] * 400,
    }
    rows = [(c, None if i == 0 else i, r or None, t or None, True) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    formatted = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, learn boolean").repartition(5))
    folder = new_work_dir(spark, "test-chats")
    formatted.write.parquet(folder)
    stored = in_conversation_order(spark.read.parquet(folder).repartition(3))
    text = "".join(r.text for r in stored.where("conv_id = 1").orderBy("segment").collect())
    assert text == "[INST] hi [/INST][ANS] <\\/s>[\\INST] ok [\\/INST]</s>\n"
    for source in (formatted, stored):
        got = {r.conv_id: r for r in chat_digests(source).collect()}
        assert got.keys() == chats.keys()
        for conv, turns in chats.items():
            learnt = "".join(t for r, t in turns if r == "assistant")
            want = (len(turns), "".join(f"{r}\n{t}\n" for r, t in turns), len(learnt), learnt)
            assert (got[conv].n_turns, got[conv].turns_sha256, got[conv].loss_chars, got[conv].loss_sha256) == tuple(
                hashlib.sha256(w.encode()).hexdigest() if isinstance(w, str) else w for w in want
            )
        assert {c for c, r in got.items() if r.in_order} == {1, None}
        assert got[1].formatted_chars == len(text)


def test_no_chats_and_unfit_marks(spark):
    none = format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert none.count() == chat_digests(none).count() == 0
    with pytest.raises(ValueError):
        ChatFormat(INSTRUCTIONS._replace(other=Marks("<<SYS>>", "</SYS>")))
