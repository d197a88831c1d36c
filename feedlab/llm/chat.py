"""Conversations rebuilt from an event log and rendered for training, in SQL functions only.

An event belongs to one message of one conversation and has a sequence number.
``message`` and ``edit`` set the text, ``delta`` appends to it, ``regenerate``
discards what was streamed so far and starts again with its own text. A message
stands where its first event stands.

The template wraps each message in control strings. Wherever a text holds a
control string, its own or one of a common instruction format, a backslash goes
behind the first character; one more is added if backslashes stand there
already, so ``unescape`` restores every text exactly.

Both steps of the fold use a layout by conversation, so the log is shuffled once.
A conversation becomes one string, so it has to fit one row.

Null texts count as empty, as do null roles; unknown kinds count as
``message``. Events with equal sequence numbers are taken by message, then text.
Conversations with a null id are one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# What may follow the first character of a control string: turn markers, sequence and instruction tags.
TAILS = r"(?=\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + TAILS, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + TAILS, "$1$2")


def turn_events(turns: DataFrame) -> DataFrame:
    """A table of finished turns (conv_id, turn, role, text) as an event log.

    Every row is a message of its own. Rows of one turn follow each other by
    role, then text; rows without a turn come first.
    """
    place = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", F.row_number().over(place).cast("bigint").alias("seq"), "role",
                        F.lit("message").alias("kind"), "text").withColumn("message", F.col("seq"))


def fold_events(events: DataFrame) -> DataFrame:
    """One row per conversation: ``messages``, an array of (seq, message, role, text) in order.

    A log that is already laid out by ``conv_id`` is not shuffled again.
    """
    step = F.struct("seq", F.coalesce("kind", F.lit("message")).alias("kind"),
                    F.coalesce("text", F.lit("")).alias("text"), "role")
    by_message = (events.groupBy("conv_id", "message")
                  .agg(F.sort_array(F.collect_list(step)).alias("steps")))
    restart = F.array_max(F.transform("steps", lambda s, i: F.when(s["kind"] == "delta", 0).otherwise(i)))
    message = by_message.select(
        "conv_id", F.struct(
            F.col("steps")[0]["seq"].alias("seq"), F.col("message"),
            F.coalesce(F.get(F.array_compact(F.col("steps")["role"]), F.lit(0)), F.lit("")).alias("role"),
            F.array_join(F.slice(F.col("steps")["text"], restart + 1, F.size("steps")), "").alias("text")).alias("m"))
    return message.groupBy("conv_id").agg(F.sort_array(F.collect_list("m")).alias("messages"))


def render(conversations: DataFrame) -> DataFrame:
    """``formatted`` text and ``loss`` spans of folded conversations.

    A loss span (turn, start, end) covers the escaped text of an assistant
    message, in code points from the start of its turn, so that readers need
    not count from the start of a long conversation.
    """
    turns = F.transform("messages", lambda m: F.struct(
        m["role"].alias("role"), escape(F.regexp_replace(m["role"], "\n", " ")).alias("name"),
        escape(m["text"]).alias("body")))
    spans = F.filter(F.transform("turns", lambda t, i: F.struct(
        i.alias("turn"), (F.length(t["name"]) + len(OPEN) + 1).alias("start"),
        (F.length(t["name"]) + len(OPEN) + 1 + F.length(t["body"])).alias("end"),
        (t["role"] == "assistant").alias("own"))), lambda s: s["own"])
    return conversations.select("conv_id", turns.alias("turns")).select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(
            F.lit(OPEN), t["name"], F.lit("\n"), t["body"], F.lit(CLOSE))), "").alias("formatted"),
        F.transform(spans, lambda s: F.struct(s["turn"], s["start"], s["end"])).alias("loss"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Turns (role, text) and the unescaped texts under the loss mask, recovered from the rendering."""
    cut = F.split(F.col("formatted"), r"(?<=<\|im_end\|>\n)")
    parts = F.filter(cut, lambda p: p != "")
    head, tail = len(OPEN) + 1, len(CLOSE)
    def body(p):
        return F.substring(p, F.lit(head), F.length(p) - (head - 1 + tail))
    turns = F.transform("parts", lambda p: F.struct(
        unescape(F.substring_index(body(p), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(body(p), r"\A[^\n]*\n", "")).alias("text")))
    masked = F.transform("loss", lambda s: unescape(
        F.substring(F.get(F.col("parts"), s["turn"]), s["start"] + 1, s["end"] - s["start"])))
    return (rendered.withColumn("parts", parts)
            .select("conv_id", "formatted", turns.alias("turns"), masked.alias("loss_texts")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format a table of turns and describe what can be read back from the output."""
    back = read_back(render(fold_events(turn_events(turns))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return back.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"), F.length(loss).cast("bigint").alias("loss_chars"),
                       F.sha2(loss, 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
