"""Chat templates and turn span detection that treats the template as a black box.

A template is any function from a list of messages to text. Rendering one additional turn at a time
and diffing consecutive outputs shows where each turn starts and ends, and whether the template
modified its earlier output.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Message(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Message]], str]


class TurnSpan(NamedTuple):
    """Half-open code point ranges of a full turn, including delimiters, and of its text alone."""

    start: int
    end: int
    text_start: int
    text_end: int


class RenderedConversation(NamedTuple):
    text: str
    spans: list[TurnSpan]
    rewrites_history: bool


class DelimitedTurnTemplate:
    """Renders each turn as ``### role: text</turn>`` followed by a newline.

    Backslashes and delimiters inside a role or text are backslash-escaped, so the only unescaped
    delimiters are the template's own and ``parse`` round-trips the messages exactly.
    """

    _TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): (.*?)</turn>\n", re.DOTALL)
    _ESCAPED = re.compile(r"\\(.)", re.DOTALL)

    def __call__(self, messages: Sequence[Message]) -> str:
        return "".join(
            f"### {self.escape(role).replace(':', r'\:')}: {self.escape(text)}</turn>\n"
            for role, text in messages
        )

    def escape(self, text: str) -> str:
        text = text.replace("\\", r"\\").replace("</turn>", r"<\/turn>")
        return text.replace("#", r"\#") if "###" in text else text

    def unescape(self, text: str) -> str:
        return self._ESCAPED.sub(r"\1", text)

    def parse(self, formatted: str) -> list[Message]:
        return [
            Message(*map(self.unescape, turn)) for turn in self._TURN.findall(formatted)
        ]


def render(template: Template, messages: Sequence[Message]) -> RenderedConversation:
    """Render ``messages`` with the template and return the output with each message's span.

    If every output is a prefix of the next, a turn's span is the text it appended. Otherwise the
    template rewrites history, for example by dropping earlier reasoning or moving a closing token.
    That invalidates earlier offsets, so each text is located again in the final output, and a turn
    spans from the end of the previous turn's text to the end of its own.
    """
    output, spans, rewrites_history = "", [], False
    for count in range(1, len(messages) + 1):
        prev_output = output
        output = template(messages[:count])
        if rewrites_history := not output.startswith(prev_output):
            break
        text_span = _find_text_span(template, messages[:count], count - 1, output)
        spans.append(
            TurnSpan(len(prev_output), len(output), *(text_span or [len(output)] * 2))
        )
    if not rewrites_history:
        return RenderedConversation(output, spans, False)

    output = template(messages)
    spans = []
    prev_end = 0
    for turn_idx in range(len(messages)):
        start, end = _find_text_span(template, messages, turn_idx, output) or (
            prev_end,
            prev_end,
        )
        spans.append(TurnSpan(min(prev_end, start), end, start, end))
        prev_end = end
    return RenderedConversation(output, spans, True)


def _find_text_span(
    template: Template, messages: Sequence[Message], turn_idx: int, output: str
) -> tuple[int, int] | None:
    """Return the span of a turn's text in ``output``, or None if the template omits it.

    Renders the turn with two different placeholders and excludes the prefix and suffix common to
    all outputs. There is no substring search, so text that resembles a delimiter or another turn
    cannot cause a false match.
    """
    probe_a, probe_b = (
        template(
            [
                *messages[:turn_idx],
                Message(messages[turn_idx].role, placeholder),
                *messages[turn_idx + 1 :],
            ]
        )
        for placeholder in "01"
    )
    if probe_a == probe_b:
        return None
    prefix_len = _longest_match_length(
        lambda size: probe_a[:size] == probe_b[:size] == output[:size], len(output)
    )
    remaining_len = len(output) - prefix_len
    suffix_len = _longest_match_length(
        lambda size: probe_a[-size:] == probe_b[-size:] == output[-size:], remaining_len
    )
    return prefix_len, len(output) - suffix_len


def _longest_match_length(matches: Callable[[int], bool], max_length: int) -> int:
    """Binary search for the largest length up to ``max_length`` for which ``matches`` is true."""
    return bisect_left(
        range(1, max_length + 1), True, key=lambda size: not matches(size)
    )
