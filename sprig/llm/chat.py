"""Rebuild chat conversations from their event logs and render them for training.

A chat service logs what happens, not what remains: a message starts, streamed text
is added, a user edits it, an answer is regenerated and everything after it falls
away. The fold below keeps, per message, the text since its last fresh start, and
drops messages that a later regeneration of an earlier one made void.

A rendered turn is ``<s>role``, a line break, the text and ``</s>``. Control strings
of this family of templates inside a text get a backslash after their first
character (``</s>`` becomes ``<\\/s>``, and ``<\\/s>`` becomes ``<\\\\/s>``), which
:func:`unescaped` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<s>", "</s>"
_CONTROL_REST = r"(?=/?(?:s>|INST\]))"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL_REST, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL_REST, "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of each conversation: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``seq`` (order within the conversation), ``message``
    (the message's place), ``kind``, ``role`` and ``text``. Kinds: ``message`` starts a
    message, ``delta`` adds text, ``edit`` replaces the text so far, ``regenerate``
    starts the message again and removes all later ones logged before it.
    """
    one = Window.partitionBy("conv_id", "message")
    fresh = F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(one)
    before = Window.partitionBy("conv_id").orderBy("message").rangeBetween(Window.unboundedPreceding, -1)
    void_until = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(before)
    named = F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"]
    kept = events.select("conv_id", "seq", "message", "kind", "role", "text").select(
        "*", fresh.alias("fresh"), void_until.alias("void_until")
    )
    texts = F.array_sort(F.collect_list(F.when(
        F.col("fresh").isNull() | (F.col("seq") >= F.col("fresh")),
        F.struct("seq", F.coalesce("text", F.lit("")).alias("text")),
    )))
    return (
        kept.where(F.col("void_until").isNull() | (F.col("seq") > F.col("void_until")))
        .groupBy("conv_id", "message")
        .agg(named.alias("role"), F.array_join(F.transform(texts, lambda x: x["text"]), "").alias("text"))
    )


def render_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted string per conversation, with the spans that training should learn.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: start and length, in
    characters of ``formatted``, of every text of ``trained_role``, in order.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    head = F.concat(F.lit(TURN_START), escaped(role), F.lit("\n"))
    body = escaped(F.coalesce("text", F.lit("")))
    turns = messages.select(
        "conv_id", "message", "role", F.length(head).alias("head"), F.length(body).alias("body"),
        F.concat(head, body, F.lit(TURN_END)).alias("turn"),
    )
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("head")
    span = F.when(F.col("role") == trained_role, F.struct(start.alias("start"), F.col("body").alias("length")))
    turns = turns.select("conv_id", F.struct("message", "turn", span.alias("span")).alias("turn"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def format_conversations(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Rebuild every conversation from its events and render it.

    See :func:`fold_events` for the input and :func:`render_conversations` for the
    result. A null text is empty, a null role is an empty role, and a line break in a
    role becomes a space. An event that occurs twice counts twice. Events without a
    start still give their text. An empty log gives an empty result; other columns are
    ignored. A conversation is one value of the result, so it must fit into memory.
    """
    return render_conversations(fold_events(events), trained_role)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    parts = F.split(formatted, TURN_END, -1)
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescaped(F.substring(F.substring_index(t, "\n", 1), len(TURN_START) + 1, 2**31 - 1)).alias("role"),
        unescaped(t.substr(F.length(F.substring_index(t, "\n", 1)) + 2, F.length(t))).alias("text"),
    ))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of formatted conversations, all read back from the output."""
    turns = read_turns(F.col("formatted"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(
        "loss_spans", lambda s: unescaped(F.col("formatted").substr(s["start"].cast("int") + 1, s["length"]))
    )
    read = formatted.select(
        "conv_id", "formatted", turns.alias("turns"), F.array_join(learned, "").alias("learned")
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
