"""Training examples from conversations by prefix-target expansion.

Every assistant turn becomes an example of its own: all earlier turns are context, and only that
reply is trainable. Turns are marked with control strings, and control strings that occur inside a
text are escaped by a backslash after their first character, which ``unescape`` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OPEN, HEAD_END, CLOSE = "<|turn|>", "<|text|>", "<|end|>"

#: What follows the first character of a control string, of this template and of other common ones.
TAILS = ("|turn|>", "|text|>", "|end|>", "|im_start|>", "|im_end|>", "|endoftext|>", "s>", "/s>",
         "INST]", "/INST]", "<SYS>>", "</SYS>>")
_TAIL_PATTERN = "|".join(t.replace("|", r"\|").replace("]", r"\]") for t in TAILS)


def escape(text: Column) -> Column:
    """Put one more backslash inside everything that reads as a control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAIL_PATTERN})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_TAIL_PATTERN})", r"$1$2$3")


def chat_examples(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text", target_role: str = "assistant") -> DataFrame:
    """One row per assistant turn: ``(conv_id, example, formatted, loss_start, loss_end)``.

    ``formatted`` is the context followed by the reply; code points ``loss_start`` up to
    ``loss_end`` are the reply's escaped text, the only part to train on. Turns after the last reply
    (or a conversation without one) give a last row with an empty loss range, so every turn can be
    read back from a conversation's last example. Turns are ordered by number, then role and text;
    repeated rows stay. NULL roles and texts read as empty. Rows with a NULL conversation id form one
    conversation. Other columns are ignored.

    Each example holds its whole context, so output grows with the square of a conversation's length;
    the arrays in memory hold each turn once.
    """
    turn = F.struct(F.col(turn_col).cast("long").alias("turn"),
                    F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    talks = (turns.select(F.col(id_col).alias("conv_id"), turn.alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")))
    marked = talks.select(
        "conv_id",
        F.transform("t", lambda t: F.concat(F.lit(OPEN), escape(t["role"]), F.lit(HEAD_END), escape(t["text"]),
                                            F.lit(CLOSE))).alias("marked"),
        F.transform("t", lambda t: F.length(escape(t["text"]))).alias("chars"),
        F.transform("t", lambda t: t["role"] == target_role).alias("is_target"))
    last = F.size("marked")
    ends = F.filter(F.sequence(F.lit(1), last),
                    lambda i: F.element_at("is_target", i) | (i == last))
    cut = marked.select("*", F.posexplode(ends).alias("example", "upto"))
    text = F.array_join(F.slice("marked", F.lit(1), F.col("upto")), "")
    trained = F.element_at("is_target", F.col("upto"))
    whole = cut.select("conv_id", "example", text.alias("formatted"), trained.alias("trained"),
                       F.element_at("chars", F.col("upto")).alias("chars"))
    end = F.length("formatted") - len(CLOSE)
    return whole.select("conv_id", "example", "formatted",
                        F.when(F.col("trained"), end - F.col("chars")).otherwise(0).alias("loss_start"),
                        F.when(F.col("trained"), end).otherwise(0).alias("loss_end"))


def read_turns(formatted: Column) -> Column:
    """Array of ``(role, text)`` read back from formatted text."""
    blocks = F.filter(F.split(formatted, OPEN.replace("|", r"\|")), lambda b: b != "")
    head = HEAD_END

    def parts(block: Column) -> Column:
        at = F.instr(block, F.lit(head))
        role = F.substring(block, F.lit(1), at - 1)
        text = F.substring(block, at + len(head), F.length(block) - at - len(head) + 1 - len(CLOSE))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
    return F.transform(blocks, parts)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each conversation's examples say when read back, as counts and digests.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_sha256`` covers all
    trainable text in order; ``formatted_chars`` sums the code points of all examples.
    """
    examples = chat_examples(turns)
    start, end = F.col("loss_start"), F.col("loss_end")
    loss = unescape(F.substring("formatted", start + 1, end - start))
    per_talk = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", loss.alias("loss")))),
                                 lambda x: x["loss"]), "").alias("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.count_if(end > 0).alias("n_examples"))
    back = per_talk.withColumn("turns", read_turns(F.col("whole")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                       F.col("formatted_chars").cast("long").alias("formatted_chars"), "n_examples")


def conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``conversations`` table."""
    return spark.read.parquet(f"{folder}/conversations.parquet")
