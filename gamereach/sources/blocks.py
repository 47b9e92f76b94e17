"""Record boundary detection for quoted CSV files whose blocks are read independently.

A block may start inside or outside a quoted field, so it is summarised for both cases. A single
pass over a file's summaries resolves which case applies and produces a plan that each block uses
to split and number its own records.

An opening quote is *stray* (unmatched) if the file ends before it is closed, or if its closing
quote is followed by anything other than a comma or the end of the line. A stray quote invalidates
only its own line: subsequent lines are parsed as separate records.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple

# The effect of a line on a quoted field left open by a previous line.
CONTINUES, CLOSES, BREAKS = range(3)
# Maximum number of lines a task buffers before finding that their opening quote is unmatched.
MAX_AMBIGUOUS_LINES = 10_000


class Line(NamedTuple):
    """A line, whether it would leave a quoted field open, and its effect on one already open."""

    has_text: bool
    opens: bool
    effect: int
    text: str = ""


@dataclass
class Span:
    """The line range ``[start, stop)`` of a block, containing ``n_texts`` non-blank lines."""

    start: int = 0
    stop: int = 0
    n_texts: int = 0


@dataclass
class BlockSummary:
    """Summary of a block for one initial state: inside or outside a quoted field.

    Attributes:
        head: Leading lines that continue an open quoted field, terminated by ``head_effect``.
        n_records: Number of records between head and tail.
        tail: Trailing lines of a record that is still open.
        strays: Spans after an unmatched quote that are too long to buffer.
    """

    head: Span | None = None
    head_effect: int = CONTINUES
    n_records: int = 0
    tail: Span | None = None
    strays: list[Span] = field(default_factory=list)

    def add(self, index: int, line: Line) -> None:
        if span := self.tail:
            if line.effect != BREAKS:
                span.stop, span.n_texts = index + 1, span.n_texts + line.has_text
            if line.effect != CONTINUES:
                self._end_tail(line.effect)
            if line.effect != BREAKS:
                return
        if line.opens:
            self.tail = Span(index, index + 1, 1)
        else:
            self.n_records += line.has_text

    def _end_tail(self, effect: int) -> None:
        span, self.tail = self.tail, None
        if span is self.head:
            self.head_effect = effect
        elif effect == CLOSES:
            self.n_records += 1
        else:
            self.n_records += span.n_texts
            if span.stop - span.start > MAX_AMBIGUOUS_LINES:
                self.strays.append(span)


def summarise(lines: Iterable[Line]) -> tuple[BlockSummary, BlockSummary]:
    """Summarise a block for both initial states: outside and inside a quoted field."""
    head = Span()
    outside = BlockSummary()
    inside = BlockSummary(head=head, tail=head)
    for index, line in enumerate(lines):
        outside.add(index, line)
        inside.add(index, line)
    return outside, inside


@dataclass
class BlockPlan:
    """Plan for splitting one block into records and assigning their ids.

    Attributes:
        file_start: The id of the file's first record.
        first_id: The id of the first of the ``n_records`` records that start in this block.
        n_continued: Number of leading lines that continue a record from the previous block.
        strays: Line ranges (start to exclusive stop) where each line is a record, ignoring quotes.
    """

    file_start: int
    n_records: int
    strays: dict[int, int]
    first_id: int = 0
    n_continued: int = 0

    def records(self, lines: Iterable[Line]) -> Iterator[tuple[int, str, bool]]:
        """Yield each record's id and text, and whether the record crosses a block boundary."""
        first_id = self.first_id - (self.n_continued > 0)
        for record_id, (text, is_partial) in enumerate(
            self._cut(enumerate(lines)), first_id
        ):
            yield record_id, text, is_partial

    def _cut(self, lines: Iterator[tuple[int, Line]]) -> Iterator[tuple[str, bool]]:
        if self.n_continued:
            yield "\n".join(
                line.text for _, line in islice(lines, self.n_continued)
            ), True
        buffer, ignore_quotes_until = [], 0
        for index, line in lines:
            if buffer and line.effect != BREAKS:
                buffer.append(line)
                if line.effect == CLOSES:
                    yield "\n".join(buffered.text for buffered in buffer), False
                    buffer = []
                continue
            if buffer:
                yield from (
                    (buffered.text, False) for buffered in buffer if buffered.has_text
                )
            ignore_quotes_until = self.strays.get(index, ignore_quotes_until)
            buffer = [line] if line.opens and index >= ignore_quotes_until else []
            if line.has_text and not buffer:
                yield line.text, False
        if buffer:
            yield "\n".join(buffered.text for buffered in buffer), True


def plan_file(
    summaries: Iterable[tuple[BlockSummary, BlockSummary]], file_start: int
) -> list[BlockPlan]:
    """Build a plan for each block of a file from the ``summarise`` results, given in block order."""
    plans, open_spans = [], []
    for outside, inside in summaries:
        summary = inside if open_spans else outside
        stray_quote_ranges = {span.start: span.stop for span in summary.strays}
        plans.append(BlockPlan(file_start, summary.n_records, stray_quote_ranges))
        if open_spans and summary.head_effect != CONTINUES:
            _resolve_spans(
                [*open_spans, (plans[-1], summary.head)], summary.head_effect
            )
            open_spans = []
        if summary.tail:
            open_spans.append((plans[-1], summary.tail))
    _resolve_spans(open_spans, BREAKS)
    next_id = file_start
    for plan in plans:
        plan.first_id, next_id = next_id, next_id + plan.n_records
    return plans


def _resolve_spans(spans: list[tuple[BlockPlan, Span]], effect: int) -> None:
    """Merge spans in consecutive blocks into one record, or split them by line after a stray quote."""
    for index, (plan, span) in enumerate(spans):
        if effect == BREAKS:
            plan.n_records += span.n_texts
            plan.strays[span.start] = max(span.stop, plan.strays.get(span.start, 0))
        elif index == 0:
            plan.n_records += 1
        else:
            plan.n_continued = span.stop
