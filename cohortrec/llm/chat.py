"""Chat formatting of conversations, with DataFrame operations only.

Each conversation becomes one training text. Neighbouring turns of the same role
share one message:

    <|role|>user<|text|>first text<|next|>second text<|end|>

followed by a newline. Roles and texts are escaped so that ``<|`` only ever
starts a marker, and ``read_back`` recovers every turn exactly. The loss mask
lists the spans of the formatted text a model should learn to produce: the texts
of the chosen role, without their markers.

Defined cases: a null text or role counts as empty; rows are ordered by turn
(null first), then role, then text, so repeated turn numbers and repeated rows
all stay; a conversation that never has the learned role has an empty mask; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """Double each backslash, then break every ``<|`` with a single one."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo ``escape``: only a broken ``<|`` holds a single backslash."""
    joined = F.replace(text, F.lit("<\\|"), F.lit("<|"))
    return F.replace(joined, F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text) rows: ``formatted``
    and ``loss_spans``, an array of (start, length) in characters, start from 0."""
    collected = (
        turns.select("conv_id", F.struct(
            "turn",
            escape(F.coalesce("role", F.lit(""))).alias("role"),
            escape(F.coalesce("text", F.lit(""))).alias("text"),
        ).alias("said"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    )

    def piece(turn: Column, i: Column) -> Column:
        """A text with what stands before it: a new message, or a separator in one."""
        opening = F.concat(F.lit(ROLE), turn["role"], F.lit(TEXT))
        role_before = F.get("turns", i - 1)["role"]
        lead = (
            F.when(i == 0, opening)
            .when(role_before == turn["role"], F.lit(NEXT))
            .otherwise(F.concat(F.lit(END), opening))
        )
        return F.struct(lead.alias("lead"), turn["role"].alias("role"), turn["text"].alias("text"))

    def advance(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["lead"])
        length = F.length(piece["text"]).cast("long")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        learned = piece["role"] == escape(F.lit(learned_role))
        return F.struct(
            (start + length).alias("at"),
            F.when(learned, F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"),
        )

    nothing = F.struct(
        F.lit(0).cast("long").alias("at"),
        F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"),
    )
    texts = F.transform("pieces", lambda p: F.concat(p["lead"], p["text"]))
    return collected.select("conv_id", F.transform("turns", piece).alias("pieces")).select(
        "conv_id",
        F.concat(F.array_join(texts, ""), F.lit(END)).alias("formatted"),
        F.aggregate("pieces", nothing, advance, lambda end: end["spans"]).alias("loss_spans"),
    )


def _split(text: Column, marker: str) -> Column:
    return F.split(text, marker.replace("|", "\\|"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    messages = F.filter(_split(formatted, END), lambda m: m != "")

    def turns_of(message: Column) -> Column:
        parts = _split(F.substring(message, len(ROLE) + 1, 2**31 - 1), TEXT)
        return F.transform(_split(parts[1], NEXT), lambda text: F.struct(
            unescape(parts[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(messages, turns_of))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """What the loss mask covers, unescaped and joined."""
    return F.array_join(F.transform(loss_spans, lambda span: unescape(
        F.substring(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")


def formatting_digest(turns: DataFrame) -> DataFrame:
    """Format all conversations, read the result back, and sum it up per conversation
    so that a reader can check it against the source rows."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        format_conversations(turns)
        .select(
            "conv_id", read_back(F.col("formatted")).alias("turns"),
            learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
        .select(
            "conv_id", F.size("turns").cast("long").alias("n_turns"),
            F.sha2(told, 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
        )
    )
