"""Chat formatting: one training string per conversation, with a loss mask, and the way back.

The turns of a conversation are collected, sorted and merged where neighbours have the
same role, then written one block after the other::

    [INST]user[TEXT]Hello[TURN]Anyone there?[/INST]<s>Yes.</s>

Assistant blocks stand between ``<s>`` and ``</s>``; every other block names its role.
``[TURN]`` parts the merged turns. A control string inside a text gets a backslash
after its first character, and one more if it has some already, so that formatting can
be undone exactly; all other text stays as it is.

Turns with equal numbers are ordered by role and text, and a null number comes first.
Null roles and texts are empty. A null conversation id is a conversation of its own.
Everything runs as Spark expressions. One conversation is one row, so it has to fit in
memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
_CONTROL = r"(?:/?INST\]|TEXT\]|TURN\]|/?s>)"
_BLOCK = r"(?s)(?:\[INST\]|<s>).*?(?:\[/INST\]|</s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*{_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*{_CONTROL})", "$1$2")


def _merge(turns: Column) -> Column:
    """Blocks (role, texts) of neighbouring turns with the same role."""
    empty = F.array().cast("array<struct<role:string,texts:array<string>>>")

    def add(blocks: Column, turn: Column) -> Column:
        last = F.element_at(blocks, -1)
        same = (F.size(blocks) > 0) & (F.try_element_at(blocks, F.lit(-1))["role"] == turn["role"])
        longer = F.struct(turn["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        alone = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        return F.when(same, F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(longer))).otherwise(
            F.concat(blocks, F.array(alone))
        )

    return F.aggregate(turns, empty, add)


def _head(block: Column) -> Column:
    return F.when(block["role"] == ASSISTANT, "<s>").otherwise(F.concat(F.lit("[INST]"), block["role"], F.lit("[TEXT]")))


def _written(block: Column) -> Column:
    tail = F.when(block["role"] == ASSISTANT, "</s>").otherwise("[/INST]")
    return F.concat(_head(block), F.array_join(block["texts"], "[TURN]"), tail)


def _loss_spans(blocks: Column) -> Column:
    """(start, length) of every assistant text in the formatted string, in code points."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def text_span(state: Column, text: Column) -> Column:
        span = F.struct(state["at"].alias("start"), F.length(text).alias("length"))
        return F.struct(
            (state["at"] + F.length(text) + len("[TURN]")).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")
        )

    def add(state: Column, block: Column) -> Column:
        inside = F.struct((state["at"] + len("<s>")).alias("at"), state["spans"].alias("spans"))
        spans = F.when(block["role"] == ASSISTANT, F.aggregate(block["texts"], inside, text_span)["spans"])
        return F.struct(
            (state["at"] + F.length(_written(block))).alias("at"), F.coalesce(spans, state["spans"]).alias("spans")
        )

    return F.aggregate(blocks, start, add)["spans"]


def format_chats(turns: DataFrame) -> DataFrame:
    """Per conversation: ``conv_id``, ``formatted`` and ``loss_spans``, from rows conv_id, turn, role, text."""
    turn = F.struct(
        F.col("turn"),
        escape(F.coalesce(F.col("role"), F.lit(""))).alias("role"),
        escape(F.coalesce(F.col("text"), F.lit(""))).alias("text"),
    )
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
        .select("conv_id", _merge(F.col("_turns")).alias("_blocks"))
        .select(
            "conv_id",
            F.array_join(F.transform("_blocks", _written), "").alias("formatted"),
            _loss_spans(F.col("_blocks")).alias("loss_spans"),
        )
    )


def read_chats(formatted: Column) -> Column:
    """The turns (role, text) that a formatted string was made of."""

    def turns(block: Column) -> Column:
        spoken = F.startswith(block, F.lit("<s>"))
        body = F.regexp_replace(block, r"(?s)^(?:<s>|\[INST\].*?\[TEXT\])|(?:</s>|\[/INST\])$", "")
        role = F.when(spoken, ASSISTANT).otherwise(unescape(F.regexp_extract(block, r"(?s)^\[INST\](.*?)\[TEXT\]", 1)))
        return F.transform(
            F.split(body, r"\[TURN\]", -1), lambda text: F.struct(role.alias("role"), unescape(text).alias("text"))
        )

    return F.flatten(F.transform(F.regexp_extract_all(formatted, F.lit(_BLOCK), F.lit(0)), turns))


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations, read them back, and digest what was read.

    Columns: conv_id, n_turns, turns_sha256 (of role and text, each ended by a line
    feed), loss_chars, loss_sha256 (of all text under the loss mask), formatted_chars.
    """
    read = format_chats(turns).select(
        "conv_id",
        "formatted",
        read_chats(F.col("formatted")).alias("_turns"),
        F.array_join(loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("_loss"),
    )
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("_loss"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
