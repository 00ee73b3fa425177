"""Training dialogues from the perspective of every participant.

A conversation among several people becomes one dialogue for each of them: that
speaker's messages are rendered as the assistant's, everybody else's as those of
users who are named, and only the speaker's own words are marked as targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_START, MESSAGE_END = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame, context_speakers: tuple[str, ...] = ("system",)) -> DataFrame:
    """Render every conversation once for each participant, message by message.

    ``turns`` has conv_id, turn, role (the speaker) and text; other columns are
    ignored.  Returns one row per conversation, participant and message, so a
    conversation of any length has the same form and never has to fit one task:

    - ``conv_id``, ``assistant`` (the participant who speaks as the assistant);
    - ``turn``, ``tie``: the dialogue's order, by turn (null first) and then tie;
    - ``role`` (assistant, user or a context speaker) and ``name`` (of users);
    - ``text``: the rendered message; in order, they add up to the dialogue;
    - ``target``: whether the message is to be learnt;
    - ``target_start``: the character of ``text`` from which it is, up to its end
      (the words and the end mark, not the role before them); else null.

    ``context_speakers`` give instructions and take no part: they keep their role,
    are never a perspective, and a conversation with nobody else yields nothing.
    Null texts are empty messages.  A row repeated exactly is one message.  Rows
    without a speaker come from a participant named ``unknown``.  Rows without
    conv_id belong to no common conversation: each is a dialogue of its own.
    """
    messages = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("body")).distinct()
    in_context = F.col("speaker").isin(*context_speakers)
    speakers = (turns.select(F.col("conv_id").alias("c"), F.coalesce("role", F.lit("unknown")).alias("assistant"))
                .where(F.col("c").isNotNull() & ~F.col("assistant").isin(*context_speakers)).distinct())
    alone = messages.where(F.col("conv_id").isNull() & ~in_context).withColumn("assistant", F.col("speaker"))
    views = messages.join(speakers, F.col("conv_id") == F.col("c")).drop("c").unionByName(alone)

    target = F.col("speaker") == F.col("assistant")
    role = F.when(target, F.lit("assistant")).when(in_context, F.col("speaker")).otherwise(F.lit("user"))
    name = F.when(~target & ~in_context, F.col("speaker"))
    head = F.concat(F.lit(MESSAGE_START), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))
    return views.select(
        "conv_id", "assistant", "turn", F.xxhash64("speaker", "body").alias("tie"), role.alias("role"),
        name.alias("name"), F.concat(head, "body", F.lit(MESSAGE_END)).alias("text"), target.alias("target"),
        F.when(target, F.length(head)).alias("target_start"))
