"""Chat formatting: one training example per assistant turn, with all earlier turns as its context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``, so it can't hold a control string; ``unescape`` undoes it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    """A role stays on one line of the format."""
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    # A line break's backslash stands alone; a backslash of the role itself is doubled.
    parts = F.split(role, r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("<\\|"), F.lit("<|")), F.lit("\\n"), F.lit("\n"))), "\\")


def chat_examples(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One example for each assistant turn: all turns up to it, with only that reply trainable.

    Returns ``conversation``, ``example`` (from 1), ``n_turns``, ``text``,
    ``loss_start`` and ``loss_chars``: the span of the example's text, in code
    points, that the loss covers (the escaped reply without its markers).  Turns
    after the last reply, or of a conversation without one, come in one last
    example whose span is null, so every turn is in the output.

    Null roles and texts count as empty.  Turns that tie in number are ordered
    by role, then text; repeated rows stay; rows without a conversation id form
    one conversation.  An example holds its whole context, so the output of one
    conversation grows with the square of its turns.
    """
    said = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    talks = turns.groupBy(F.col(conversation).alias("conversation")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")))
    bodies = F.transform("turns", lambda t: escape(t["text"]))
    ends = F.filter(
        F.transform("turns", lambda t, i: F.when((t["role"] == ASSISTANT) | (i == F.size("turns") - 1), i + 1)),
        lambda i: i.isNotNull(),
    )
    talks = talks.select("conversation", "turns", heads.alias("heads"), bodies.alias("bodies"), F.posexplode(ends).alias("nth", "n"))
    before = F.zip_with(
        F.slice("heads", 1, F.col("n") - 1), F.slice("bodies", 1, F.col("n") - 1), lambda h, b: F.concat(h, b, F.lit(END + "\n"))
    )
    talks = talks.select(
        "conversation", "nth", "n", F.array_join(before, "").alias("context"),
        F.get("heads", F.col("n") - 1).alias("head"), F.get("bodies", F.col("n") - 1).alias("body"),
        (F.get("turns", F.col("n") - 1)["role"] == ASSISTANT).alias("reply"),
    )
    return talks.select(
        "conversation",
        (F.col("nth") + 1).alias("example"),
        F.col("n").cast("long").alias("n_turns"),
        F.concat("context", "head", "body", F.lit(END + "\n")).alias("text"),
        F.when(F.col("reply"), F.length("context") + F.length("head")).alias("loss_start"),
        F.when(F.col("reply"), F.length("body")).alias("loss_chars"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), as they were before formatting."""
    parts = F.slice(F.split(text, r"<\|im_start\|>", -1), 2, F.size(F.split(text, r"<\|im_start\|>", -1)))
    role = lambda part: F.substring_index(part, "\n", 1)
    return F.transform(
        parts,
        lambda part: F.struct(
            _unescape_role(role(part)).alias("role"),
            unescape(F.substring(part, F.length(role(part)) + 2, F.length(part) - F.length(role(part)) - len(END) - 2)).alias("text"),
        ),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of what its examples hold, read back from their formatted text.

    ``n_turns`` and ``turns_sha256`` cover the turns of the longest example, which
    holds all; ``loss_chars`` and ``loss_sha256`` the trainable text of all
    examples in order; ``formatted_chars`` is the longest example's length.
    """
    examples = chat_examples(turns)
    loss = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))
    read = examples.select("conversation", "example", "text", loss.alias("loss"))
    whole = read.groupBy("conversation").agg(
        F.max_by("text", "example").alias("text"),
        F.sort_array(F.collect_list(F.struct("example", "loss"))).alias("losses"),
    )
    losses = F.array_join(F.transform("losses", lambda x: F.coalesce(x["loss"], F.lit(""))), "")
    whole = whole.select("conversation", "text", read_turns(F.col("text")).alias("turns"), losses.alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
