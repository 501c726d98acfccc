"""Chat formatting: conversations to training examples with one reply each.

Every assistant turn becomes an example of its own. All turns before it are
context and only the reply itself is under the loss mask.

A turn is written ``<|start|>role<|text|>text<|end|>`` and a line break. Inside
roles and texts ``<|`` gets a backslash after the ``<`` (one more where there are
some already), so a text can't pass for a mark and is read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>\n"
TURN = r"(?s)<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def training_examples(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text", reply: str = "assistant", keep_rest: bool = False) -> DataFrame:
    """``conv_id``, ``example`` (from 1), ``formatted``, ``loss_start`` and ``loss_end``
    (code points of ``formatted``, end excluded).

    Turns are taken by ``turn``, then role and text. A null role or text is empty.
    With ``keep_rest``, turns after the last reply make one more example that
    trains nothing (``loss_start`` equals ``loss_end``), so no turn is lost;
    without it they are left out, and a conversation without a reply gives no row.
    A conversation is put together in one task: it must fit there, as its
    last example does in any case.
    """
    ordered = turns.groupBy(conv_id).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")))
    ).alias("_turns"))
    written = ordered.select(conv_id, F.transform("_turns", lambda t: F.struct(
        (t["role"] == reply).alias("trained"), F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT)).alias("head"),
        escape(t["text"]).alias("body"))).alias("_turns"))
    ends = F.filter(F.transform("_turns", lambda t, i: F.when(
        t["trained"] | (F.lit(keep_rest) & (i + 1 == F.size("_turns"))), i + 1)), lambda i: i.isNotNull())
    examples = written.select(conv_id, "_turns", F.posexplode(ends).alias("_k", "_end"))
    last = F.get("_turns", F.col("_end") - 1)
    before = F.array_join(F.transform(F.slice("_turns", 1, F.col("_end") - 1),
                                      lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    context = examples.select(conv_id, (F.col("_k") + 1).alias("example"),
                              F.concat(before, last["head"]).alias("_context"), last.alias("_last"))
    start = F.length("_context")
    return context.select(
        conv_id, "example", F.concat("_context", "_last.body", F.lit(END)).alias("formatted"), start.alias("loss_start"),
        (start + F.when(F.col("_last.trained"), F.length("_last.body")).otherwise(0)).alias("loss_end"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of role and text."""
    return F.arrays_zip(*(F.transform(F.regexp_extract_all(formatted, F.lit(TURN), k), unescape).alias(name)
                          for k, name in ((1, "role"), (2, "text"))))


def trained_text(formatted: Column, start: Column, end: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return unescape(F.substring(formatted, start + 1, end - start))


def read_back(examples: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Digests of each conversation as its examples hold it: all turns from the
    longest example, and the trained texts in order with nothing between."""
    whole = F.max_by("formatted", "example")
    texts = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(
        "example", trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_end")).alias("text")))),
        lambda x: x["text"]), "")
    found = examples.groupBy(conv_id).agg(whole.alias("_whole"), texts.alias("_loss"),
                                          F.sum(F.length("formatted")).alias("formatted_chars"))
    turns = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.withColumn("_turns", read_turns(F.col("_whole"))).select(
        conv_id, F.size("_turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
