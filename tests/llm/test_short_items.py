"""Short benchmark items count only as whole lines, and rewritten history is reported."""

from __future__ import annotations

from wordtally.llm.chat import conversation_digests, format_conversations, instruction_template
from wordtally.llm.contamination import contaminated


def test_short_items_are_whole_lines(spark):
    docs = [(1, "We met yesterday. Yes we did."), (2, "Is it?\nYES!\nyes\nno"), (3, "A list of a b"), (4, "yes"), (5, None)]
    items = spark.createDataFrame([(7, "Yes"), (8, "A"), (9, "yes."), (10, "?!")], "item_id bigint, text string")
    got = contaminated(spark.createDataFrame(docs, "doc_id bigint, text string"), items).collect()
    assert {tuple(r) for r in got} == {(2, 7, 0, 9), (2, 9, 0, 9), (4, 7, 0, 3), (4, 9, 0, 3)}


def test_every_prefix_is_rendered(spark):
    def counting(turns: list) -> str:
        return f"{len(turns) // 3} " + instruction_template(turns)

    rows = [(1, i, ("user", "assistant")[i % 2], f"text {i}") for i in range(7)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    assert [r.rewrites for r in format_conversations(table, counting).orderBy("turn").collect()] == [
        False, False, True, False, False, True, False
    ]
    assert conversation_digests(format_conversations(table, counting)).first().rewrites
    digest = conversation_digests(format_conversations(table, instruction_template)).first()
    assert (digest.n_turns, digest.rewrites) == (7, False)
