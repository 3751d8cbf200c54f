"""Chat transcripts as training text, with each turn's place found by rendering prefixes.

A template is any function from a list of turns to a text. It is rendered for each longer
prefix of a conversation; what an output adds to the one before is the new turn's span. A
template whose output changes what earlier turns gave is reported, never trained on.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]]], str]
START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    """No control string is left: each ``<`` before backslashes and a bar gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """Each turn between control strings: its role, a line break and its text."""
    return "".join(f"{START}{escape_role(role)}\n{escape(text)}{END}\n" for role, text in turns)


def turn_spans(turns: list[tuple[str, str]], template: Template) -> tuple[str, list[tuple[int, int]], bool]:
    """The whole output, each turn's span in it, and whether a longer prefix changed an earlier part."""
    shown, spans = template([]), []
    for n in range(1, len(turns) + 1):
        longer = template(turns[:n])
        if not longer.startswith(shown):
            return template(turns), [], True
        spans.append((len(shown), len(longer)))
        shown = longer
    return shown, spans, False


def render(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row for each conv_id: formatted, turn_spans, loss_spans (code points), rewrites_history.

    Turns go by ``turn``, then role and text; null roles and texts are empty and repeated rows
    are turns of their own. Loss falls on assistants' texts: the turn's span without what the
    same turn with an empty text has at its ends. Rows with null conv_id form one conversation.
    """
    schema = (
        "conv_id long, formatted string, turn_spans array<struct<start:int,end:int>>,"
        "loss_spans array<struct<start:int,end:int>>, rewrites_history boolean"
    )

    def spans_of(pairs: list[tuple[int, int]]) -> list[dict[str, int]]:
        return [{"start": a, "end": b} for a, b in pairs]

    def one(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv, rows in zip(batch["conv_id"], batch["turns"]):
                turns = [(r["role"], r["text"]) for r in rows]
                text, spans, rewrites = turn_spans(turns, template)
                loss = []
                for n, (a, b) in enumerate(spans):
                    if turns[n][0] == "assistant":
                        empty = template([*turns[:n], ("assistant", "")])[a:]
                        head = 0
                        while head < len(empty) and empty[head] == text[a + head] and not empty.startswith(END, head):
                            head += 1
                        loss.append((a + head, b - (len(empty) - head)))
                out.append((conv, text, spans_of(spans), spans_of(loss), rewrites))
            yield pd.DataFrame(out, columns=["conv_id", "formatted", "turn_spans", "loss_spans", "rewrites_history"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.withColumn("conv_id", F.col("conv_id").cast("long")).mapInPandas(one, schema)


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a text that ``marked_turns`` wrote."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, text = part.removesuffix(f"{END}\n").split("\n", 1)
        turns.append((unescape_role(role), unescape(text)))
    return turns
