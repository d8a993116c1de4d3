r"""Conversations as training text that can be read back exactly.

A turn is written between the marks of its role::

    [INST] question [/INST]<s> answer </s>

Other roles stand in ``[ROLE name] ... [/ROLE]``. The text of the assistant is
what a model is trained on, so the loss mask covers just that.

A text may hold such marks itself. Every turn is therefore written, read again
and compared with its source; where they differ or more marks are found than
the turn's own two, a backslash goes into each mark inside the text
(``[\INST]``), one more where some stand there already. Reading takes one away.
A tokenizer thus never meets a mark inside a text. Everything is done by Spark's
own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN = r"\[INST\] |<s> |\[ROLE [^\] ]*\] "
CLOSE = r" \[/INST\]| </s>| \[/ROLE\]"
TURN = f"(?s)({OPEN})(.*?)({CLOSE})"
#: All marks, with or without spaces around them.
MARKS = r"\[/?INST\]|</?s>|\[ROLE |\[/ROLE\]"
_MARK = r"(/?INST\]|/?s>|ROLE |/ROLE\])"


def escape(text: Column) -> Column:
    """Add a backslash to every mark in ``text``."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take away what :func:`escape` has added."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _MARK, "$1$2$3")


def _opening(role: Column) -> Column:
    return F.when(role == "user", "[INST] ").when(role == "assistant", "<s> ").otherwise(
        F.concat(F.lit("[ROLE "), F.url_encode(role), F.lit("] ")))


def _closing(role: Column) -> Column:
    return F.when(role == "user", " [/INST]").when(role == "assistant", " </s>").otherwise(" [/ROLE]")


def _parts(formatted: Column, group: int) -> Column:
    return F.regexp_extract_all(formatted, F.lit(TURN), F.lit(group))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    role = lambda mark: F.when(mark == "[INST] ", "user").when(mark == "<s> ", "assistant").otherwise(
        F.url_decode(F.regexp_extract(mark, r"\[ROLE ([^\] ]*)\]", 1)))
    return F.zip_with(_parts(formatted, 1), _parts(formatted, 2), lambda mark, text: F.struct(role(mark).alias("role"), unescape(text).alias("text")))


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: ``conv_id``, ``n_turns``, ``formatted`` and
    ``loss_spans`` (first character and length of each text under the mask).

    Turns are put in the order of ``turn``, null first; those with the same
    number follow by role and text, and repeated rows stay. A null text or role
    counts as empty. Rows with a null id form one conversation. An empty table
    gives no rows. Other columns are ignored.
    """
    role_, text_ = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), role_.alias("role"), text_.alias("text"))
    piece = lambda inner: F.concat(_opening(F.col("role")), inner, _closing(F.col("role")))
    raw = piece(F.col("text"))
    survives = (F.regexp_count(raw, F.lit(MARKS)) == 2) & (F.regexp_extract(raw, TURN, 0) == raw) & (unescape(F.col("text")) == F.col("text"))
    rows = rows.withColumn("inner", F.when(survives, F.col("text")).otherwise(escape(F.col("text"))))
    rows = rows.withColumn("piece", piece(F.col("inner")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = (rows.withColumn("number", F.row_number().over(order))
            .withColumn("start", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("piece")))
    span = F.when(F.col("role") == "assistant", F.struct(
        F.col("number"), (F.col("start") + F.length(_opening(F.col("role")))).alias("start"), F.length("inner").cast("long").alias("length")))
    pieces = F.array_sort(F.collect_list(F.struct("number", "piece")))
    return (rows.groupBy("conv_id").agg(F.count("*").alias("n_turns"), pieces.alias("pieces"), F.array_sort(F.collect_list(span)).alias("spans"))
            .select("conv_id", "n_turns", F.array_join(F.col("pieces.piece"), "").alias("formatted"),
                    F.transform("spans", lambda s: F.struct(s["start"], s["length"])).alias("loss_spans")))


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask: what a model is trained on, as it was before formatting."""
    cut = lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))
    return F.array_join(F.transform(loss_spans, cut), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe what is read back from the result: the
    turns, the text under the loss mask, and the size of the formatted text."""
    read = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                              masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(whole).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
