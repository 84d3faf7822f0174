"""Chat formatting: layouts, reversible escapes and the loss mask."""

import hashlib

import pytest

from claimcast.llm.chat import canonical_turns, chat_digests, format_chat, read_turns

# Made-up turns that hold the template's own control strings and escapes.
TURNS = [
    (1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nhi"), (1, 1, "assistant", r"a <\|b <\\| \\ <|| é"),
    (1, 2, "us\ner\\n<|", None), (1, 3, None, ""), (1, 4, "assistant", "end\n"),
    (2, None, "user", "x"), (2, 0, "assistant", "y"), (2, 0, "assistant", "y"), (3, 0, "user", "only"),
]


def test_turns_survive_formatting(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = format_chat(canonical_turns(rows, "conv_id"))
    digests = {r.conv_id: r for r in chat_digests(formatted, "conv_id").collect()}
    read = {r.conv_id: r.turns for r in formatted.select("conv_id", read_turns(formatted.formatted).alias("turns")).collect()}
    for conv in (1, 2, 3):
        turns = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        assert [(t.role, t.text) for t in read[conv]] == turns
        loss = "".join(text for role, text in turns if role == "assistant")
        listed = "".join(f"{role}\n{text}\n" for role, text in turns)
        row = digests[conv]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss))
        assert row.turns_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_layouts_are_recognised_by_their_fields(spark):
    expected = [("user", "q"), ("assistant", "a")]
    tables = [
        spark.createDataFrame([(1, "q", "a")], "id long, prompt string, response string"),
        spark.createDataFrame([(1, "", "a", "q")], "id long, input string, output string, instruction string"),
        spark.createDataFrame([(1, [("q", "user"), ("a", "assistant")])], "id long, messages array<struct<content:string,role:string>>"),
        spark.createDataFrame([(1, [("human", "q"), ("gpt", "a")])], "id long, conversations array<struct<from:string,value:string>>"),
    ]
    for table in tables:
        row = canonical_turns(table, "id").first()
        assert [(t.role, t.text) for t in row.turns] == expected
    with pytest.raises(ValueError, match="subject"):
        canonical_turns(spark.createDataFrame([(1, "x")], "id long, subject string"), "id")
