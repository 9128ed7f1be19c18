"""Training examples from conversations: every reply with all that was said before it.

Turns become text with three control strings: what the model reads is
``[INST]role``, a line break, the text and ``[/INST]``; a reply is its text and ``</s>``. Where a
text holds a control string itself, a backslash after its first character takes it out of use, and
one more is added where such backslashes were there already, so that reading gives back every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLY = "assistant"  # the role whose turns are learnt
# After the first character of a control string, with any backslashes that follow it.
_INSIDE_CONTROL = r"(?<=[\[<])%s(?=\\*(?:/?INST\]|/s>))"
_TURN = r"(?s)\[INST\].*?\[/INST\]|.*?</s>"


def escaped(text: Column) -> Column:
    """The text without control strings."""
    return F.regexp_replace(text, _INSIDE_CONTROL % "", r"\\")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, _INSIDE_CONTROL % r"\\", "")


def chat_examples(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One example per reply: the conversation up to it as ``text``, only the reply itself to be learnt.

    Returns the conversation's id, ``example`` (from 1), ``text``, ``loss_start`` and ``loss_chars``
    (the part to learn, in characters from 0) and ``whole``, true for the last example. Turns that
    follow the last reply make an example of their own with nothing to learn, so ``whole`` examples
    together hold every turn of every conversation.

    Rows go by turn, null first, then by role and text; repeated rows stay. A null role or text
    reads as empty, and a null id is a conversation of its own. Other columns are not read. An
    example needs memory for a few copies of its conversation, one example at a time.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    talks = rows.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(t: Column) -> Column:
        asked = F.concat(F.lit("[INST]"), F.url_encode(t["role"]), F.lit("\n"), escaped(t["text"]), F.lit("[/INST]"))
        return F.when(t["role"] == REPLY, F.concat(escaped(t["text"]), F.lit("</s>"))).otherwise(asked)

    talks = talks.select("conv_id", F.transform("turns", lambda t: t["role"] == REPLY).alias("learnt"), F.transform("turns", piece).alias("pieces"))
    last = F.size("pieces")
    ends = F.filter(F.sequence(F.lit(1), last), lambda k: F.get("learnt", k - 1) | (k == last))
    each = talks.select("*", F.posexplode(ends).alias("at", "end"))
    before = F.array_join(F.slice("pieces", 1, F.col("end") - 1), "")
    final = F.element_at("pieces", F.col("end"))
    return each.select(
        F.col("conv_id").alias(conv_col), (F.col("at") + 1).alias("example"), F.concat(before, final).alias("text"),
        F.char_length(before).alias("loss_start"),
        F.when(F.get("learnt", F.col("end") - 1), F.char_length(final) - len("</s>")).otherwise(0).alias("loss_chars"),
        (F.col("end") == last).alias("whole"),
    )


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted text."""

    def turn(piece: Column) -> Column:
        asked = F.substring(piece, len("[INST]") + 1, F.char_length(piece) - len("[INST][/INST]"))
        header = F.substring_index(asked, "\n", 1)
        said = F.substring(asked, F.char_length(header) + 2, F.char_length(asked))
        reply = F.substring(piece, F.lit(1), F.char_length(piece) - len("</s>"))
        return F.when(
            piece.startswith("[INST]"), F.struct(F.url_decode(header).alias("role"), unescaped(said).alias("text"))
        ).otherwise(F.struct(F.lit(REPLY).alias("role"), unescaped(reply).alias("text")))

    return F.transform(F.regexp_extract_all(text, F.lit(_TURN), F.lit(0)), turn)


def example_digests(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    Turns come from the ``whole`` example and are digested as role, line break, text, line break.
    The learnt text is that of all examples in order, with nothing between. ``formatted_chars``
    counts the characters of all the conversation's examples.
    """
    turns = F.when(F.col("whole"), read_turns(F.col("text")))
    learnt = unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))
    read = examples.select(conv_col, "example", F.char_length("text").alias("chars"), learnt.alias("learnt"), turns.alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read.select(conv_col, "example", "chars", "learnt", F.size("turns").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"))
    per = read.groupBy(conv_col).agg(
        F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        F.sort_array(F.collect_list(F.struct("example", "learnt"))).alias("learnt"), F.sum("chars").cast("long").alias("formatted_chars"),
    )
    per = per.withColumn("learnt", F.array_join("learnt.learnt", ""))
    return per.select(
        conv_col, "n_turns", "turns_sha256", F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars",
    )
