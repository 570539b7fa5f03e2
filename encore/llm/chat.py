r"""Chat formatting that can be read back exactly.

A turn is written as a header line, its text and an end mark:

    ### user:
    How are you?
    </turn>

Every rendered turn is parsed again. Where the parser does not return what went
in, because the text itself holds a mark, the marks inside the text get a
backslash, which the parser takes off again, and the result is checked anew.
Texts without conflicts stay as they are. All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.lines import bound

HEADER, END = "### ", "</turn>"
_MARKS = f"({HEADER}|{END})"
_UNESCAPED = r"(?<!\\)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _MARKS, r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + _MARKS, "$1")


def _header(role: Column) -> Column:
    r"""The header line. In a role, backslashes, colons and line ends are written as \\, \c and \n."""
    plain = F.replace(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit(":"), F.lit("\\c")), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit(HEADER), F.replace(plain, F.lit("#"), F.lit("\\h")), F.lit(":\n"))


def _role(written: Column) -> Column:
    # \\ is set aside first, so that what follows it is not taken for an escape.
    parts = F.transform(F.split(written, r"\\\\"), lambda p: F.replace(F.replace(F.replace(
        p, F.lit("\\c"), F.lit(":")), F.lit("\\n"), F.lit("\n")), F.lit("\\h"), F.lit("#")))
    return F.array_join(parts, "\\")


def rendered(role: Column, text: Column) -> Column:
    return F.concat(_header(role), text, F.lit(f"\n{END}\n"))


def parsed(conversation: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    turns = F.split(conversation, _UNESCAPED + HEADER)

    def turn(part: Column) -> Column:
        colon = F.locate(":\n", part)
        body = F.split(F.substr(part, colon + 2), _UNESCAPED + END, 2)[0]
        return F.struct(_role(F.substr(part, F.lit(1), colon - 1)).alias("role"),
                        unescaped(F.substr(body, F.lit(1), F.length(body) - 1)).alias("text"))

    return F.transform(F.filter(turns, lambda part, i: i > 0), turn)


def formatted(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
              text_column: str = "text", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: (id, formatted, loss_spans).

    ``loss_spans`` lists the (start, bytes) of the texts to learn from, those of
    ``learned_role``, as positions in the UTF-8 form of ``formatted``. Turns are
    ordered by number, then role and text. NULL roles and texts are empty; rows
    without a conversation id form one conversation; repeated rows are repeated
    turns. A conversation is one string, so one task must be able to hold it.
    """
    text, role = F.col("text"), F.col("role")
    same = lambda written: bound(parsed(rendered(role, written)), lambda got: (
        (F.size(got) == 1) & F.coalesce(got[0]["text"] == text, F.lit(False)) & F.coalesce(got[0]["role"] == role, F.lit(False))))
    turns = (conversations.select(
        F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"),
        F.coalesce(text_column, F.lit("")).alias("text"))
        .withColumn("written", F.when(same(text), text).otherwise(escaped(text)))
        .withColumn("written", F.when(same(F.col("written")), F.col("written")).otherwise(
            F.raise_error(F.lit("a turn cannot be read back")))))
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    placed = (turns.withColumn("whole", rendered(role, F.col("written")))
              .withColumn("place", F.row_number().over(order))
              .withColumn("end", F.sum(F.octet_length("whole").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    size = F.octet_length("written")
    span = F.when(role == learned_role, F.struct(
        (F.col("end") - F.lit(len(f"\n{END}\n")) - size).alias("start"), size.alias("bytes")))
    joined = placed.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "whole", span.alias("span")))).alias("turns"))
    return joined.select("id", F.array_join("turns.whole", "").alias("formatted"),
                         F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def digests(formatted_chats: DataFrame) -> DataFrame:
    """What a reader gets back from formatted conversations: turns, and the text under the loss mask."""
    learned = bound(F.col("formatted").cast("binary"), lambda raw: F.array_join(F.transform(
        "loss_spans", lambda s: unescaped(F.substr(raw, s["start"].cast("int") + 1, s["bytes"]).cast("string"))), ""))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted_chats.withColumns({"turns": parsed(F.col("formatted")), "learned": learned})
            .select(F.col("id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turns, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars")))
