"""Rebuild conversations from their event logs and render them as training text.

A log holds one event per row: ``conv_id``, ``seq``, ``turn``, ``kind``, ``role``, ``text``.
A ``message`` opens a message at its turn, a ``delta`` adds streamed text to it, an ``edit``
replaces its text, and a ``regenerate`` discards it so that later deltas start anew.

The template marks every turn with ``<|im_start|>role`` and ``<|im_end|>``. A text that holds
``<|`` itself, or ``<~|``, ``<~~|`` and so on, gets one more ``~`` there, so no text can forge a
mark and reading back removes exactly what was added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.texts import whole

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", r"<~$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at the line break, so a line break inside it becomes ``</``."""
    return F.regexp_replace(F.regexp_replace(role, r"<(~*)([|/])", r"<~$1$2"), "\n", "</")


def _unescape_role(role: Column) -> Column:
    return F.regexp_replace(F.replace(role, F.lit("</"), F.lit("\n")), r"<~(~*)([|/])", r"<$1$2")


def _folded(events: Column) -> Column:
    """The message that its events, in order, leave: ``seq``, ``role`` and ``text``."""
    last_reset = F.array_max(F.transform(
        events, lambda e, i: F.when(e["kind"] != "delta", i).otherwise(0)))
    live = F.slice(events, last_reset + 1, F.size(events))
    roles = F.filter(F.transform(events, lambda e: e["role"]), lambda r: r.isNotNull())
    return F.struct(
        F.element_at(events, 1)["seq"].alias("seq"),
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def final_messages(events: DataFrame) -> DataFrame:
    """The messages a log ends with: ``conv_id``, ``turn``, ``seq``, ``role``, ``text``.

    Events of a turn apply in order of ``seq``; equal ones in order of kind, role and text. A
    null text is empty, a null kind is a ``message``, and a null role leaves the role as it
    was, or empty. Two ``message`` events at one turn are two messages. Events before the first
    ``message`` of a turn open one. Null ids and turns count as values of their own, and nulls
    come first. Only the events of one turn are gathered at a time.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit("message")).alias("kind"), "role",
                     whole(F.col("text")).alias("text"))
    logs = events.groupBy("conv_id", "turn").agg(F.sort_array(F.collect_list(event)).alias("log"))
    opens = F.filter(F.sequence(F.lit(1), F.size("log")),
                     lambda i: (i == 1) | (F.element_at(F.col("log"), i)["kind"] == "message"))
    until = lambda k: F.coalesce(F.get(F.col("opens"), k + 1), F.size("log") + 1)
    parts = F.transform("opens", lambda start, k: F.slice("log", start, until(k) - start))
    return (logs.withColumn("opens", opens)
            .select("conv_id", "turn", F.explode_outer(parts).alias("events"))
            .select("conv_id", "turn", _folded(F.col("events")).alias("m"))
            .select("conv_id", "turn", "m.seq", "m.role", "m.text"))


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` holds the start and end, in characters of ``formatted``, of each text the
    model is trained on: what the assistant said, without marks. A conversation is one text, so
    it must fit into one row; everything before that last step is spread by turn. An empty log
    gives an empty result.
    """
    head = F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n"))
    messages = (final_messages(events)
                .withColumn("head", head).withColumn("body", _escape(F.col("text")))
                .select("conv_id", "turn", "seq", "role", "head", "body"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "seq", "role", "body")
    n_head, n_body = F.length("head"), F.length("body")
    upto = F.sum(n_head + n_body + len(TURN_END)).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (messages.withColumn("nth", F.row_number().over(in_order))
              .withColumn("end", upto - len(TURN_END)))
    span = F.when(F.col("role") == TRAINED_ROLE,
                  F.struct((F.col("end") - n_body).alias("start"), F.col("end")))
    turn = F.struct("nth", F.concat("head", "body", F.lit(TURN_END)).alias("text"),
                    span.alias("span"))
    return (placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id",
                    F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("formatted"),
                    F.array_compact(F.transform("turns", lambda t: t["span"]))
                    .alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    turns = F.split(formatted, r"<\|im_end\|>\n")
    after = len(TURN_START) + 1

    def turn(rendered: Column) -> Column:
        line = F.locate("\n", rendered)
        return F.struct(
            _unescape_role(F.substring(rendered, F.lit(after), line - after)).alias("role"),
            _unescape(F.substring(rendered, line + 1, F.length(rendered))).alias("text"))

    return F.transform(F.filter(turns, lambda t: t != ""), turn)


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask as they were said, one after the other."""
    return F.array_join(F.transform(loss_spans, lambda s: _unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format stored turns and describe what can be read back from the formatted text.

    ``conversations`` has ``conv_id``, ``turn``, ``role``, ``text``, one finished message a row.
    """
    events = conversations.select("conv_id", F.col("turn").alias("seq"), "turn",
                                  F.lit("message").alias("kind"), "role", "text")
    read = (format_conversations(events)
            .withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("trained", read_trained_text(F.col("formatted"), F.col("loss_spans"))))
    said = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
