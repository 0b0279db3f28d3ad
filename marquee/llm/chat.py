"""Chat formatting that reads back exactly.

A conversation becomes one string: every turn is START role SEPARATOR text END.
The string is parsed again with the grammar that a reader uses.  Where the
turns that come back differ from the source, because a text itself holds
control strings, the texts are escaped, and then nothing in them can be taken
for a control string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more into those that have some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _segments(turns: Column) -> Column:
    """The pieces of the formatted text, each with whether a model is trained on it."""
    def of(turn: Column) -> Column:
        def piece(text: Column, trained: Column = F.lit(False)) -> Column:
            return F.struct(text.alias("text"), trained.alias("trained"))
        return F.array(piece(F.concat(F.lit(START), turn["role"], F.lit(SEPARATOR))),
                       piece(turn["text"], turn["role"] == TRAINED_ROLE), piece(F.lit(END)))
    return F.flatten(F.transform(turns, of))


def _join(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    def turn(chunk: Column) -> Column:
        role = F.substring_index(chunk, SEPARATOR, 1)
        rest = F.substr(chunk, F.char_length(role) + len(SEPARATOR) + 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring_index(rest, END, 1)).alias("text"))

    chunks = F.split(formatted, START.replace("|", r"\|"), -1)
    return F.transform(F.slice(chunks, 2, F.greatest(F.size(chunks) - 1, F.lit(0))), turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text).

    Returns per conversation: conv_id; formatted; segments, its pieces in
    order (text, trained: the loss mask).  Turns are ordered by number, those
    of one number by role and text; repeated rows stay.  A null role or text
    counts as empty, a null turn comes first; rows without conv_id form one
    conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
              .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))
    plain = source.withColumn("segments", _segments(F.col("turns")))
    escaped = F.transform("turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    checked = plain.withColumn("same", parse(_join(F.col("segments"))) == F.col("turns"))
    return (checked.withColumn("segments", F.when(F.col("same"), F.col("segments")).otherwise(_segments(escaped)))
            .select("conv_id", _join(F.col("segments")).alias("formatted"), "segments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader gets from :func:`format_conversations`.

    Returns per conversation: conv_id, n_turns, turns_sha256 (of role, line
    break, text, line break of every turn), loss_chars and loss_sha256 (of all
    text that is trained on), formatted_chars.
    """
    trained = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"]))
    read = formatted.select("conv_id", parse(F.col("formatted")).alias("turns"), F.array_join(trained, "").alias("loss"),
                            F.char_length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
