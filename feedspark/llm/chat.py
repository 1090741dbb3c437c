"""Chat formatting of logged conversations, snapshots of one conversation collapsed first.

A chat service that logs the whole conversation after every turn leaves snapshots that are
prefixes of longer ones. Each conversation state, after every turn, gets a rolling hash:
the exclusive or of its turns' hashes, each taken with the turn's number. A conversation is
a prefix of a longer one exactly if its final hash is among the hashes of unfinished states;
an anti-join keeps the others. Of equal conversations the one with the least id stays.

Exclusive or combines before the shuffle and in any order, so states come from grouped sums
over blocks of turns, and a conversation that holds a large share of all turns is spread
over many tasks. Only hashes are compared; texts are moved once, to render what is kept.
A conversation is rendered in parts of ``block`` turns (nearly always one part), so no row
grows without bound; the parts joined in order are its whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.llm.text import read_table
from feedspark.session import materialize

TEMPLATE = "<|im_start|>{role}\n{text}<|im_end|>\n"
STATE = ["n", "h1", "h2"]


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with an id; a turn without a number comes first, a null role or text is empty."""
    return conversations.where("conv_id is not null").select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _xor() -> list[Column]:
    return [F.bit_xor(h).alias(h) for h in STATE[1:]]


def prefix_states(conversations: DataFrame, block: int = 1024) -> DataFrame:
    """conv_id, turn -> the number of turns so far, two rolling hashes of them, and whether it is the last."""
    hashed = (_turns(conversations)
              .select("conv_id", "turn", F.xxhash64("turn", "role", "text").alias("h1"),
                      F.xxhash64(F.lit(31), "text", "role", "turn").alias("h2")).distinct())  # repeated rows count once
    turns = materialize(hashed.groupBy("conv_id", "turn").agg(F.count("*").alias("n"), *_xor())
                        .withColumn("block", F.floor(F.col("turn") / block)))
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("n").alias("n"), *_xor(), F.max("turn").alias("end"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    starts = blocks.select(
        "conv_id", "block", F.max("end").over(whole).alias("end"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"),
        *(F.coalesce(F.bit_xor(h).over(before), F.lit(0)).alias(f"{h}0") for h in STATE[1:]))
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    inside = turns.select("conv_id", "block", "turn", F.sum("n").over(so_far).alias("n"),
                          *(F.bit_xor(h).over(so_far).alias(h) for h in STATE[1:]))
    return inside.join(starts, ["conv_id", "block"]).select(
        "conv_id", "turn", (F.col("n") + F.col("n0")).alias("n"),
        *(F.col(h).bitwiseXOR(F.col(f"{h}0")).alias(h) for h in STATE[1:]), (F.col("turn") == F.col("end")).alias("last"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id of the conversations that are no prefix of a longer one, one of each set of equal ones."""
    states = materialize(prefix_states(conversations))
    final = states.where("last").groupBy(*STATE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    return final.join(states.where("not last").select(*STATE).distinct(), STATE, "left_anti").select(
        "conv_id", F.col("n").alias("n_turns"), "copies")


def render(conversations: DataFrame, template: str = TEMPLATE, block: int = 1024) -> DataFrame:
    """conv_id, part -> the chat text of up to ``block`` turns in order; repeated turns are written once."""
    before, rest = template.split("{role}")
    between, after = rest.split("{text}")
    turns = _turns(conversations).withColumn("part", F.floor(F.col("turn") / block))
    ordered = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    line = F.transform(ordered, lambda t: F.concat(F.lit(before), t["role"], F.lit(between), t["text"], F.lit(after)))
    return turns.groupBy("conv_id", "part").agg(F.array_join(line, "").alias("chat"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """``conversations(conv_id, turn, role, text)`` -> conv_id, part, n_turns, copies, chat of maximal conversations.

    Rows without a conv_id belong to no conversation. ``copies`` counts the equal conversations
    that a kept one stands for.
    """
    kept = maximal_conversations(conversations)
    return (render(conversations.join(kept.select("conv_id"), "conv_id", "left_semi")).join(kept, "conv_id")
            .select("conv_id", "part", "n_turns", "copies", "chat"))


def chat_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal logged conversation as chat text."""
    return formatted_chats(read_table(spark, tables_dir, "conversations"))
