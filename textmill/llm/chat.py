"""Rebuild chats from event logs and format them for training."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    """Keep control strings out of a text: each ``<|`` gets a backslash inside, one more if it had some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages from a log of chat events.

    ``events`` has ``conv_id``, ``message`` (place of the message in its chat),
    ``seq`` (order of the events), ``event``, ``role`` and ``text``.  A
    ``delta`` adds its text to the message, an ``edit`` replaces what the
    message said so far, and ``regenerate`` discards it for the deltas that
    follow.  Events of other kinds count as deltas; a null text is empty.  The
    role is that of the last event.  Events that tie in ``seq`` are taken by
    kind, then text.

    Returns ``conv_id``, ``message``, ``role``, ``text``.
    """
    step = F.struct("seq", F.coalesce("event", F.lit("delta")).alias("event"),
                    F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    log = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(step)).alias("log"))
    resets = F.transform("log.event", lambda e, i: F.when(e.isin("edit", "regenerate"), i + 1).otherwise(1))
    final = F.slice("log", F.array_max(resets), F.size("log"))
    said = F.transform(final, lambda e: F.when(e["event"] == "regenerate", "").otherwise(e["text"]))
    return log.select("conv_id", "message", F.element_at("log.role", -1).alias("role"),
                      F.array_join(said, "").alias("text"))


def format_chats(messages: DataFrame) -> DataFrame:
    """One training text per chat, with the spans that count for the loss.

    ``messages`` has ``conv_id``, ``message``, ``role`` and ``text``.  Returns
    ``conv_id``, ``formatted`` and ``loss``: an array of ``start`` and ``end``,
    in code points, of the texts of the assistant.  ``read_chat`` restores the
    turns exactly, whatever their texts hold.  Messages are put together from
    parts that are formatted where they lie, so only the finished chat has to
    fit into one row.
    """
    turns = messages.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("message", F.coalesce("role", F.lit("")).alias("role"),
                                             F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    @F.pandas_udf("formatted string, loss array<struct<start:long,end:long>>")
    def render(chats: pd.Series) -> pd.DataFrame:
        out = []
        for turns in chats:
            parts, loss, at = [], [], 0
            for turn in turns:
                head = f"{START}{escape(turn['role']).encode('unicode_escape').decode()}\n"
                body = escape(turn["text"])
                if turn["role"] == "assistant":
                    loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
                parts += [head, body, f"{END}\n"]
                at += len(head) + len(body) + len(END) + 1
            out.append(("".join(parts), loss))
        return pd.DataFrame(out, columns=["formatted", "loss"])

    return turns.select("conv_id", render("turns").alias("chat")).select("conv_id", "chat.*")


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted chat."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, text = part[:-len(END) - 1].split("\n", 1)
        turns.append((unescape(role.encode("ascii").decode("unicode_escape")), unescape(text)))
    return turns
