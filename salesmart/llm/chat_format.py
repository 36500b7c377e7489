"""Chat formatting with a grammar round trip.

A turn is an opening mark, its role, a line break, its text and a closing mark.
Each rendered turn is parsed again with the one pattern that defines the
grammar.  Where the role and text that come back differ from the source, the
text holds control strings; it is escaped by a backslash after their first
character, and parses back to the source.  The output keeps a turn in pieces,
each with its loss mask, so training code needs no offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One turn: prompts stand in [INST] marks, answers of the assistant in <s> marks.
TURN = r"(?s)(?:\[INST\]|<s>)([^\n]*)\n(.*?)(?:\[/INST\]|</s>)"
_CONTROL = r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _parsed(rendered: Column, group: int) -> Column:
    found = F.regexp_extract_all(rendered, F.lit(TURN), F.lit(group))
    return F.transform(found, F.url_decode if group == 1 else unescape)


def format_chats(conversations: DataFrame) -> DataFrame:
    """Render conversations (``conv_id``, ``turn``, ``role``, ``text``), one row each.

    Returns ``conv_id`` and ``pieces``, an array of (``text``, ``loss``) whose
    texts joined are the formatted conversation; ``loss`` marks the assistant's
    own words.  Turns are ordered by turn, then role and text; repeated turns stay;
    a null turn comes first; a null role or text is empty.  Rows without
    ``conv_id`` form one conversation.  A conversation is built in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    answer = F.col("role") == "assistant"
    turns = turns.select(
        "*",
        F.concat(F.when(answer, "<s>").otherwise("[INST]"), F.url_encode("role"), F.lit("\n")).alias("opening"),
        F.when(answer, "</s>").otherwise("[/INST]").alias("closing"),
    )
    plain = F.concat("opening", "text", "closing")
    same = (_parsed(plain, 1) == F.array("role")) & (_parsed(plain, 2) == F.array("text"))
    body = F.when(same, F.col("text")).otherwise(escape(F.col("text")))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = F.array(piece(F.col("opening"), F.lit(False)), piece(body, answer), piece(F.col("closing"), F.lit(False)))
    turns = turns.select("conv_id", F.struct("turn", "role", "text", pieces.alias("pieces")).alias("t"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.flatten(F.transform("t", lambda t: t["pieces"])).alias("pieces"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations back: ``turns`` (role, text), ``loss_text``, ``formatted``."""
    joined = formatted.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), "pieces")
    loss = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
    turns = F.arrays_zip(_parsed(F.col("formatted"), 1).alias("role"), _parsed(F.col("formatted"), 2).alias("text"))
    return joined.select("conv_id", turns.alias("turns"), loss.alias("loss_text"), "formatted")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back and sum each up in counts and digests."""
    read = read_chats(format_chats(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
