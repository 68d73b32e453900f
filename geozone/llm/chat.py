"""Write conversations as training text and mark the words to learn from.

A chat template is taken as a black box that turns a list of turns into text.
Rendering the first one, two, three, ... turns and comparing each output with the
one before shows where every turn lies; a template that changes what it wrote for
earlier turns is found out the same way.  Rendering a turn with two different
one-letter texts shows where its text lies within it.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]
LEARN_FROM = "assistant"
SCHEMA = ("conv_id long, formatted string, turn_ends array<long>, loss_spans array<struct<start:long,end:long>>, "
          "rewrites_history boolean, turns_read array<struct<role:string,text:string>>")
_COLON = r"\:"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*)</turn>\n", re.DOTALL)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: ``### role: text</turn>`` on a line of its own.  A
    backslash keeps ``#``, ``</turn>`` and backslashes of a text from being read as marks."""
    return "".join([f"### {_escaped(role).replace(':', _COLON)}: {_escaped(text)}</turn>\n" for role, text in turns])


def _escaped(text: str) -> str:
    return text.replace("\\", r"\\").replace("#", r"\#").replace("</turn>", r"<\/turn>")


def plain(text: str) -> str:
    """A text as it was before ``marked_turns`` added backslashes."""
    return _ESCAPED.sub(r"\1", text)


def read_turn(text: str) -> Turn:
    """Role and text of one turn that ``marked_turns`` wrote."""
    role, said = _TURN.fullmatch(text).groups()
    return plain(role), plain(said)


def locate(template: Template, turns: list[Turn]) -> tuple[str, list[int], list[tuple[int, int]], bool]:
    """The rendered text, where each turn ends, the spans of the texts to learn from,
    and whether the template rewrites history.  If it does, there are no places."""
    output, ends, learn = template([]), [], []
    for n, (role, _) in enumerate(turns, 1):
        before, output = output, template(turns[:n])
        if not output.startswith(before):
            return template(turns), [], [], True
        ends.append(len(output))
        if role == LEARN_FROM:
            a, b = (template([*turns[:n - 1], (role, letter)]) for letter in "ab")
            if not (a.startswith(before) and b.startswith(before)):
                return template(turns), [], [], True
            start = len(before) + len(os.path.commonprefix([a[len(before):], b[len(before):]]))
            learn.append((start, len(output) - (len(a) - start - 1)))
    return output, ends, learn, False


def format_conversations(turns: DataFrame, template: Template = marked_turns,
                         reader: Callable[[str], Turn] = read_turn) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): the formatted text,
    where its turns end, loss_spans (character spans to learn from, escapes included),
    rewrites_history, and the turns as read back from the formatted text.

    Turns go by number, those with equal numbers by role and text; repeated rows are
    turns of their own.  A null text or role is empty.  Rows without a conv_id form
    one conversation, and those without a number come first.  Other columns are not
    read.  One conversation is held at a time, and the time for it grows with the
    square of its turns."""

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        names = [f.name for f in schema]
        for conv_id, group in groupby(rows, key=itemgetter(0)):
            output, ends, learn, rewrites = locate(template, [(role, text) for _, role, text in group])
            read = [reader(output[a:b]) for a, b in zip([len(template([])), *ends], ends)]
            row = (conv_id, output, ends, [{"start": a, "end": b} for a, b in learn], rewrites, [{"role": r, "text": t} for r, t in read])
            yield pa.RecordBatch.from_pylist([dict(zip(names, row))], schema=schema)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("turn_ends", pa.list_(pa.int64())),
                        ("loss_spans", pa.list_(span)), ("rewrites_history", pa.bool_()), ("turns_read", pa.list_(turn))])
    said = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (said.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(render, SCHEMA))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back, as counts and digests:
    n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars."""
    digest = F.udf(lambda text, spans: _learned(text, spans), "struct<loss_chars:long,loss_sha256:string>")
    lines = F.transform("turns_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (format_conversations(turns).withColumn("learned", digest("formatted", "loss_spans"))
            .select("conv_id", F.size("turns_read").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    "learned.loss_chars", "learned.loss_sha256", F.char_length("formatted").cast("long").alias("formatted_chars")))


def _learned(text: str, spans: list) -> tuple[int, str]:
    said = "".join(plain(text[s["start"]:s["end"]]) for s in spans)
    return len(said), hashlib.sha256(said.encode()).hexdigest()
