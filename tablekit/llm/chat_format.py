"""Training text from chat logs.

A log is a stream of events. Folding them gives each message its final text:
streamed deltas are appended, an edit replaces what was there, and a
regeneration starts the message again. Rendering joins the messages of a
conversation under a template whose control strings can't occur inside
messages, and marks the spans on which a model is trained. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """No ``<|`` is left: a backslash goes between the two, before any that are there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """Undoes ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escaped_role(role: Column) -> Column:
    """A role on one line: line feeds, ``%`` and ``<`` become %0A, %25 and %3C."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def unescaped_role(role: Column) -> Column:
    """Undoes ``escaped_role``."""
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def events_of_turns(turns: DataFrame) -> DataFrame:
    """One complete message per row of conv_id, turn, role and text.

    Rows of the same turn stay separate messages, in order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return turns.select("conv_id", number.alias("message"), number.alias("seq"), F.lit("message").alias("kind"), "role", "text")


def final_messages(events: DataFrame) -> DataFrame:
    """conv_id, message, role and text after all events.

    ``events`` has conv_id, message (the number of the message that an event
    is about; messages are in this order), seq, kind, role and text. Kinds are
    ``message`` and ``edit``, which set the whole text, ``delta``, which
    appends, and ``regenerate``, which starts again from its own text. Nulls
    in role and text are empty. The role is that of the first event.
    """
    per_message = Window.partitionBy("conv_id", "message").orderBy("seq")
    cut = F.col("kind").isin("message", "edit", "regenerate").cast("int")
    # Text before the last event that sets it is dropped before anything is gathered.
    numbered = events.select(
        "conv_id", "message", "seq", F.coalesce("text", F.lit("")).alias("text"),
        F.first(F.coalesce("role", F.lit(""))).over(per_message).alias("role"), F.sum(cut).over(per_message).alias("version"),
    )
    last = F.max("version").over(Window.partitionBy("conv_id", "message"))
    pieces = numbered.withColumn("last", last).where("version = last")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("seq", "text"))), lambda p: p["text"])
    return pieces.groupBy("conv_id", "message").agg(F.first("role").alias("role"), F.array_join(parts, "").alias("text"))


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """conv_id, formatted, and ``loss``, the spans of ``formatted`` to train on.

    A span has the start and the length, in code points, of the text of one
    message with ``trained_role``, without the template's own strings.
    """
    head = F.concat(F.lit(START), escaped_role(F.col("role")), F.lit("\n"))
    body = escaped(F.col("text"))
    in_order = Window.partitionBy("conv_id").orderBy("message")
    made = messages.select("conv_id", "message", "role", head.alias("head"), body.alias("body")).withColumn(
        "size", (F.length("head") + F.length("body") + len(END) + 1).cast("long")
    )
    placed = made.withColumn("start", F.sum("size").over(in_order) - F.col("size") + F.length("head")).withColumn("length", F.length("body").cast("long"))
    gathered = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("message", F.concat("head", "body", F.lit(f"{END}\n")).alias("text")))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("role") == trained_role, F.struct("start", "length")))).alias("loss"),
    )
    return gathered.select("conv_id", F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("formatted"), "loss")


def read_back(rendered: DataFrame) -> DataFrame:
    """conv_id, ``turns`` (role and text) and ``loss_text``, recovered from the rendered text alone."""
    pieces = F.slice(F.split("formatted", r"<\|im_end\|>\n"), F.lit(1), F.size(F.split("formatted", r"<\|im_end\|>\n")) - 1)
    turns = F.transform(
        pieces,
        lambda p: F.struct(
            unescaped_role(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
            unescaped(F.substr(p, F.instr(p, "\n") + 1)).alias("text"),
        ),
    )
    # Four bytes per code point, so that a span is found without counting from the start.
    wide = F.encode("formatted", "UTF-32")
    spans = F.transform("loss", lambda s: unescaped(F.decode(F.substr(wide, (4 * s["start"] + 1).cast("int"), (4 * s["length"]).cast("int")), "UTF-32")))
    return rendered.select("conv_id", "formatted", turns.alias("turns"), F.array_join(spans, "").alias("loss_text"))


def format_digest(turns: DataFrame) -> DataFrame:
    """Counts and digests of every conversation, read back from its formatted text.

    ``turns`` has conv_id, turn, role and text. Rows with a null conv_id form
    one conversation.
    """
    back = read_back(render(final_messages(events_of_turns(turns))))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
