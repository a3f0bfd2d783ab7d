"""Conversations as training text, with the span of every turn found by incremental black-box rendering.

A chat template is any function from turns to text. Nothing is known of its inside: successive prefixes of a
conversation are rendered, and each output is compared with the one before it. What it adds is the newest turn's
span. An output that doesn't start with the one before it shows that the template rewrites history, like one that
drops earlier reasoning; text trained on turn by turn would then differ from what the model sees later.

``marked_template`` is a template with turn marks. It escapes marks that stand inside texts, so ``read_turns`` gets
exactly the turns back.
"""

from __future__ import annotations

import os.path
import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from dealscope.session import ship_package

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Earlier turns and characters after which those that a template doesn't look back at are no longer rendered with each new turn.
WINDOW_TURNS = 16
WINDOW_CHARS = 1 << 20
#: Characters of output that a task holds before it hands them on.
BATCH_CHARS = 1 << 22

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED_OPENING = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """The text without any ``<|``, which opens all marks: it gets a backslash inside, or one more."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED_OPENING.sub(r"<\1|", text)


def marked_template(turns: list[Turn]) -> str:
    """Each turn between a start and an end mark, its role on a line of its own."""
    one_line = lambda role: escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return "".join(f"{START}{one_line(role)}\n{escape(text)}{END}\n" for role, text in turns)


def read_turns(text: str) -> list[Turn]:
    """The turns that ``marked_template`` was given."""
    role_of = lambda line: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))
    return [(role_of(role), unescape(content)) for role, content in _TURN.findall(text)]


def _common_start(a: str, b: str) -> int:
    return len(a) if b.startswith(a) else len(os.path.commonprefix((a, b)))


def content_span(template: Template, before: list[Turn], role: str, output: str) -> tuple[int, int]:
    """Where the newest turn's own text stands in ``output``, without what the template puts around it.

    Two short texts that have no character in common, rendered in its place, show what surrounds any text.
    """
    one, other = (template([*before, (role, probe)]) for probe in "01")
    start = _common_start(one, other)
    after = min(_common_start(one[::-1], other[::-1]), len(one) - start)
    return start, max(start, len(output) - after)


def locate_turns(
    template: Template, turns: Iterable[Turn], trained_roles: frozenset[str], looks_back: int | None = None
) -> Iterator[tuple[int, str, int, int, bool]]:
    """For each turn: where its output starts, the output, start and length of the text to train on, and whether
    the template changed earlier output.

    Where it did, the output replaces everything from its start on. All earlier turns are rendered with each new one, as any
    of them can matter to an unknown template. If it reads or changes at most the last ``looks_back`` of them, say so:
    the rest is then left out, and the work grows with the length of a conversation, not with its square.
    """
    before, output, total = [], "", 0
    for role, text in turns:
        # One turn stays, so that the next is never taken for the first.
        if looks_back is not None and len(before) > (needed := max(looks_back, 1)) and (
            len(before) >= needed + WINDOW_TURNS or len(output) > WINDOW_CHARS
        ):
            before = before[-needed:]
            output = template(before)
        now = template([*before, (role, text)])
        kept = _common_start(output, now)
        start, stop = content_span(template, before, role, now) if role in trained_roles else (kept, kept)
        at = total - len(output) + kept
        yield at, now[kept:], max(start - kept, 0), max(stop - max(start, kept), 0), kept < len(output)
        total = at + len(now) - kept
        before.append((role, text))
        output = now


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows in turn by conversation, their first column, across the borders of batches."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def format_conversations(
    spark: SparkSession, turns: DataFrame, template: Template = marked_template, trained_roles: Iterable[str] = ("assistant",),
    looks_back: int | None = None,
) -> DataFrame:
    """Render conversations with a chat template, and find each turn and the text to train on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. ``template`` takes a list
    of (role, text) and returns text. ``looks_back`` is the number of earlier turns that it reads or changes at most when
    it renders a new one (None: any number); long conversations take much less time with it. Returns, a row per input row:

    - ``conv_id``, ``turn``
    - ``start``: characters of the formatted conversation before this turn
    - ``text``: what this turn adds to it
    - ``loss_start``, ``loss_length``: the part of ``text`` to train on, the turn's own text if its role is in
      ``trained_roles``; a length of 0 for other turns
    - ``rewrites``: whether the template changed earlier output at this turn. ``text`` then replaces all from
      ``start`` on, and the spans found before are void

    A null role or text is empty. Turns of equal number follow each other by role, then text; repeated rows each
    count. Rows without ``conv_id`` are one conversation, those without ``turn`` come first. A conversation's rows
    come one after the other, in order. They pass through one task, which holds the turns that the template may look back at.
    """
    ship_package(spark)
    if template is marked_template:
        looks_back = 0
    trained = frozenset(trained_roles)
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    types = [*(to_arrow_type(rows.schema[c].dataType) for c in ("conv_id", "turn")), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "turn", "start", "text", "loss_start", "loss_length", "rewrites"]
        made, held = [], 0
        as_batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names)
        for conversation, rows in _conversations(batches):
            numbers = []
            contents = ((numbers.append(number), (role or "", text or ""))[1] for _, number, role, text in rows)
            for found in locate_turns(template, contents, trained, looks_back):
                made.append((conversation, numbers.pop(), *found))
                held += len(found[1])
                if held > BATCH_CHARS or len(made) >= 2000:
                    yield as_batch()
                    made, held = [], 0
        if made:
            yield as_batch()

    conv, turn = (rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    return rows.mapInArrow(
        render, f"conv_id {conv}, turn {turn}, start long, text string, loss_start long, loss_length long, rewrites boolean"
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of what marked conversations say, read back from their formatted text.

    ``formatted`` is what ``format_conversations`` returns with ``marked_template``. Returns a row per conversation:
    ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text and line feed of every turn), ``loss_chars``
    and ``loss_sha256`` (of all text to train on, unescaped) and ``formatted_chars``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in batched((one_conversation(*c) for c in _conversations(batches)), 2000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*batch), types)], names)

    def one_conversation(conversation: object, rows: Iterator[tuple]) -> tuple:
        said, trained, n_turns, n_trained, size = sha256(), sha256(), 0, 0, 0
        for _, text, start, length in rows:
            for role, content in read_turns(text):
                n_turns += 1
                said.update(f"{role}\n{content}\n".encode())
            content = unescape(text[start : start + length])
            trained.update(content.encode())
            n_trained += len(content)
            size += len(text)
        return conversation, n_turns, said.hexdigest(), n_trained, trained.hexdigest(), size

    rows = formatted.select("conv_id", "text", "loss_start", "loss_length")
    types = [to_arrow_type(rows.schema["conv_id"].dataType), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
