"""Training examples from conversations: one per assistant reply, with all earlier turns as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# Private-use characters. BREAK, written after the first character of a control string, breaks
# it up; a BREAK of the text itself and a line break in a role name are written as pairs.
BREAK, BREAK_KEPT, LINE_KEPT = "\ue000", "\ue000\ue001", "\ue000\ue002"
# Between the first and second character of the control strings of common chat templates:
# <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
INSIDE_CONTROL = r"(?<=<)(?=\||/?s>|</?SYS>>)|(?<=\[)(?=/?INST\])"


def escape(text: Column) -> Column:
    """Text without control strings; :func:`unescape` gives the original back."""
    return F.regexp_replace(F.replace(text, F.lit(BREAK), F.lit(BREAK_KEPT)), INSIDE_CONTROL, BREAK)


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, f"{BREAK}(?!\ue001)", ""), F.lit(BREAK_KEPT), F.lit(BREAK))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit(LINE_KEPT))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit(LINE_KEPT), F.lit("\n")))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Expand conversations (rows ``conv_id, turn, role, text``) into training examples.

    Returns ``conv_id, example, complete, formatted, loss_start, loss_length``. ``formatted`` holds the
    turns up to and including one assistant reply; ``loss_start`` (from 0) and ``loss_length``
    mark the escaped text of that reply, in characters, and nothing else is trained on. Turns
    after the last reply come in one more example with all turns and a null loss mask, so that
    the output holds every turn. ``complete`` marks the example with all turns.

    Turns are ordered by ``turn``, then role and text; repeated rows stay repeated. A null role
    or text counts as empty, a null ``turn`` comes first, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    rendered = talks.select("conv_id", F.transform("turns", lambda t: F.struct(
        t.role.alias("role"),
        F.concat(F.lit(TURN_START), _escape_role(t.role), F.lit("\n")).alias("head"),
        escape(t.text).alias("body"))).alias("turns"))
    n = F.size("turns")
    targets = F.filter(F.sequence(F.lit(1), n), lambda k: (F.element_at("turns", k).role == "assistant") | (k == n))
    last = F.element_at("turns", F.col("example"))
    formatted = F.concat_ws("", F.transform(F.slice("turns", F.lit(1), F.col("example")),
                                            lambda t: F.concat(t.head, t.body, F.lit(TURN_END))))
    trained = F.when(last.role == "assistant", F.length(last.body))
    return (rendered.select("conv_id", "turns", F.explode(targets).alias("example"))
            .select("conv_id", "example", (F.col("example") == n).alias("complete"), formatted.alias("formatted"),
                    trained.alias("loss_length"))
            .select("conv_id", "example", "complete", "formatted",
                    (F.length("formatted") - F.col("loss_length") - len(TURN_END)).alias("loss_start"), "loss_length"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example: an array of ``role, text``."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.struct(
        _unescape_role(F.substring_index(F.substr(p, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what reading the examples back gives, to compare with the source.

    Returns ``conv_id``; ``n_turns`` and ``turns_sha256`` (role, newline, text and newline of
    each turn) from the longest example; ``loss_chars`` and ``loss_sha256`` of all text under the
    loss masks, in order; ``formatted_chars`` and ``n_examples`` over all examples.
    """
    masked = F.expr("substring(formatted, loss_start + 1, loss_length)")
    per_talk = examples.select("conv_id", "example", F.length("formatted").alias("chars"), unescape(masked).alias("reply"),
                               F.when(F.col("complete"), F.col("formatted")).alias("all_turns"))
    found = per_talk.groupBy("conv_id").agg(
        F.max("all_turns").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))).alias("replies"),
        F.sum("chars").alias("formatted_chars"), F.count(F.lit(1)).alias("n_examples"))
    replies = F.concat_ws("", F.col("replies.reply"))
    turns = F.col("turns")
    return found.withColumn("turns", read_turns(F.col("formatted"))).select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))), 256)
        .alias("turns_sha256"),
        F.length(replies).cast("long").alias("loss_chars"), F.sha2(replies, 256).alias("loss_sha256"),
        "formatted_chars", "n_examples")

