"""Conversations rendered for chat training, checked by reading them back.

Grammar: a conversation is a sequence of turns, each
``<|im_start|>ROLE newline TEXT <|im_end|> newline``. A parser that knows only this grammar
reads the rendered conversation back; if its turns differ from the source, the content that
looks like a marker is escaped and the conversation is rendered and read again.

Escaping puts a backslash into every ``<|`` of a text (and one more where some stand there
already), so it can always be undone and never leaves a marker behind. In roles ``%``, ``<`` and
newlines are written as ``%25``, ``%3C`` and ``%0A``. All of it is Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_ROLE_SIGNS = (("%", "%25"), ("<", "%3C"), ("\n", "%0A"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _write_role(role: Column) -> Column:
    return reduce(lambda r, sign: F.replace(r, F.lit(sign[0]), F.lit(sign[1])), _ROLE_SIGNS, role)


def _read_role(role: Column) -> Column:
    return reduce(lambda r, sign: F.replace(r, F.lit(sign[1]), F.lit(sign[0])), reversed(_ROLE_SIGNS), role)


def render(turns: Column, trained_role: str, content) -> Column:
    """Segments (text, in_loss) whose texts joined are the formatted conversation."""
    def turn(t: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(START), _write_role(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("in_loss")),
            F.struct(content(t["text"]).alias("text"), (t["role"] == trained_role).alias("in_loss")),
            F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("in_loss")))
    return F.flatten(F.transform(turns, turn))


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.split(formatted, r"<\|im_start\|>")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substr(piece, F.length(role) + F.lit(2))
        return F.struct(_read_role(role).alias("role"), unescape(F.substring_index(body, END, 1)).alias("text"))
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, n_turns, segments, formatted) for each conversation of ``turns`` (conv_id, turn,
    role, text). ``segments`` marks the text to train on: in_loss is true for the texts of
    ``trained_role`` and nothing else.

    Turns are ordered by turn, then role and text where numbers repeat; repeated rows stay. Null
    roles and texts count as empty, and rows without conv_id form one conversation. Other columns
    are ignored.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows")) \
        .select("conv_id", F.transform("rows", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    plain = source.withColumn("segments", render(F.col("turns"), trained_role, lambda text: text))
    same = parse(joined(F.col("segments"))) == F.col("turns")
    safe = plain.withColumn("same", same).withColumn(
        "segments", F.when(F.col("same"), F.col("segments")).otherwise(render(F.col("turns"), trained_role, escape)))
    checked = safe.withColumn("formatted", joined(F.col("segments"))).withColumn(
        "formatted", F.when(F.col("same") | (parse(F.col("formatted")) == F.col("turns")), F.col("formatted"))
        .otherwise(F.raise_error(F.lit("a formatted conversation does not read back as its source"))))
    return checked.select("conv_id", F.size("turns").cast("long").alias("n_turns"), "segments", "formatted")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold, read back from them."""
    turns = F.array_join(F.transform(parse(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = unescape_all(F.filter("segments", lambda s: s["in_loss"]))
    return formatted.withColumn("loss", loss).select(
        "conv_id", F.size(parse(F.col("formatted"))).cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def unescape_all(segments: Column) -> Column:
    """The texts of segments, each unescaped, joined."""
    return F.array_join(F.transform(segments, lambda s: unescape(s["text"])), "")
