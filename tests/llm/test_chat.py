"""Chat conversations: folding events, reversible escaping, and the loss mask."""

from __future__ import annotations

from pyspark.sql import functions as F

from sprig.llm.chat import conversation_digests, escaped, fold_events, format_conversations, read_turns, unescaped

# Made-up event log: streamed text, an edit, and an answer that was regenerated.
EVENTS = [
    (1, 1, 0, "message", "user", "Hel"),
    (1, 2, 0, "delta", None, "lo"),
    (1, 3, 1, "message", "assistant", "first try"),
    (1, 4, 2, "message", "user", "why?"),
    (1, 5, 1, "regenerate", "assistant", "sec"),
    (1, 6, 1, "delta", None, "ond</s>"),
    (1, 7, 2, "message", "user", "old"),
    (1, 8, 2, "edit", None, "new"),
    (2, 1, 0, "message", None, None),
]
SCHEMA = "conv_id long, seq long, message int, kind string, role string, text string"


def test_events_fold_into_final_messages(spark):
    events = spark.createDataFrame(EVENTS, SCHEMA).withColumn("turn", F.lit("clash"))
    got = {(r.conv_id, r.message): (r.role, r.text) for r in fold_events(events.repartition(3)).collect()}
    assert got == {
        (1, 0): ("user", "Hello"), (1, 1): ("assistant", "second</s>"), (1, 2): ("user", "new"), (2, 0): (None, ""),
    }


def test_formatted_turns_and_loss_read_back(spark):
    formatted = format_conversations(spark.createDataFrame(EVENTS, SCHEMA))
    rows = {r.conv_id: r for r in formatted.select("*", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", "Hello"), ("assistant", "second</s>"), ("user", "new")]
    assert [tuple(t) for t in rows[2].turns] == [("", "")]
    (span,) = rows[1].loss_spans
    assert rows[1].formatted[span.start : span.start + span.length] == "second<\\/s>"
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars, digests[2].loss_chars) == (3, 10, 0)
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_escaping_is_reversible(spark):
    parts = ["<s>", "</s>", "[INST]", "[/INST]", "<\\/s>", "<\\\\s>", "\\", "<", "s>", "</", "[\\INST]", "é\n"]
    texts = [a + b + c for a in parts for b in parts for c in parts]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select("t", escaped(F.col("t")).alias("e"), unescaped(escaped(F.col("t"))).alias("back")).collect()
    assert all(r.back == r.t for r in got)
    assert not any(c in r.e for r in got for c in ("<s>", "</s>", "[INST]", "[/INST]"))
