"""Chat formatting with turn spans found by incremental rendering.

A template is a black box from a list of turns to a text.  Rendering one more
turn each time and comparing the output with the one before shows where the
new turn stands; rendering the turn with a probe as its text shows where its
text stands inside.  If an output does not begin with the one before it, the
template rewrites history, and the conversation is marked so.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text
Template = Callable[[list[Turn]], str]

LEARNED_ROLES = ("assistant",)
_PROBE = "\ue000"  # of the private use area

# A control string inside a text gets one backslash after its first character, or one more.
_CONTROL = re.compile(r"([<\[])(\\*/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def instruction_template(turns: list[Turn]) -> str:
    """``<s>role[INST]text[/INST]</s>`` per turn; control strings in roles and texts are escaped."""
    return "".join(f"<s>{escape(role)}[INST]{escape(text)}[/INST]</s>" for role, text in turns)


def parse(text: str) -> list[Turn]:
    """The turns that ``instruction_template`` has rendered."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def located(turns: list[Turn], template: Template, learned: tuple[str, ...] = LEARNED_ROLES) -> dict:
    """The rendered conversation: ``text``, the ``starts`` of its turns, the
    ``loss`` spans of the learned roles' texts and ``rewrites``.

    Each turn is rendered after all earlier ones, however many there are, since
    a template may treat the hundredth turn in a way of its own; the work grows
    with the square of a conversation's length.  A template that rewrites history
    has no reliable spans, so they are empty."""
    parts, starts, loss, length, after = [], [], [], 0, template([])
    for i, (role, text) in enumerate(turns):
        before, after = after, template(turns[: i + 1])
        if not after.startswith(before):
            return {"text": template(turns), "starts": [], "loss": [], "rewrites": True}
        if role in learned:
            probed = template([*turns[:i], (role, _PROBE)])
            at = probed.find(_PROBE, len(before)) - len(before)
            if at >= 0:
                loss.append((length + at, length + at + len(after) - len(probed) + 1))
        starts.append(length)
        parts.append(after[len(before) :])
        length += len(parts[-1])
    return {"text": "".join(parts), "starts": starts, "loss": loss, "rewrites": False}


def format_conversations(
    rows: DataFrame, template: Template = instruction_template,
    conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``starts``, ``loss``
    (spans of code points) and ``rewrites``.

    Turns are taken in order of ``turn`` (null first), ties by role and text;
    repeated rows are repeated turns.  Null roles and texts count as empty, a
    null id is a conversation of its own.  One conversation at a time is held
    in memory."""
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    turns = rows.select(F.col(conversation), F.col(turn).alias("_turn"), empty(role).alias("_role"), empty(text).alias("_text"))
    dealt = turns.repartition(conversation).sortWithinPartitions(conversation, "_turn", "_role", "_text")
    kind = rows.schema[conversation].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, done, current, heard = None, [], None, []

        def batch() -> pa.RecordBatch:
            columns = [[name for name, _ in done], *([d[k] for _, d in done] for k in ("text", "starts", "loss", "rewrites"))]
            columns[3] = [[{"start": a, "stop": b} for a, b in spans] for spans in columns[3]]
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)
            done.clear()
            return out

        for b in batches:
            span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
            schema = pa.schema([
                (conversation, b.column(0).type), ("formatted", pa.string()), ("starts", pa.list_(pa.int64())),
                ("loss", pa.list_(span)), ("rewrites", pa.bool_()),
            ])
            for name, who, said in zip(b.column(0).to_pylist(), b.column(2).to_pylist(), b.column(3).to_pylist()):
                if heard and name != current:
                    done.append((current, located(heard, template)))
                    heard = []
                    if len(done) >= 1000:
                        yield batch()
                current = name
                heard.append((who, said))
        if heard:
            done.append((current, located(heard, template)))
            yield batch()

    return dealt.mapInArrow(
        run, f"`{conversation}` {kind}, formatted string, starts array<bigint>, "
        "loss array<struct<start: bigint, stop: bigint>>, rewrites boolean",
    )


def _digests(formatted: Column | str, loss: Column | str) -> Column:
    def run(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        digest = lambda s: hashlib.sha256(s.encode("utf-8", "surrogatepass")).hexdigest()
        rows = []
        for text, own in zip(texts, spans):
            turns = parse(text)
            learned = "".join(unescape(text[s["start"] : s["stop"]]) for s in own)
            rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return F.pandas_udf(run, kind)(formatted, loss)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Turns and learned text of each conversation, read back from its formatted text."""
    formatted = format_conversations(rows)
    return formatted.select("conv_id", _digests("formatted", "loss").alias("d")).select("conv_id", "d.*")
