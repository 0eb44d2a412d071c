"""Chat template grammar for rendering turns and parsing them back unambiguously.

    conversation := begin turn*
    turn         := opener(role) text closer(role)  |  other[0] role other[1] text other[2]

A control string inside a text is escaped by a backslash after its first character, so ``</s>``
becomes ``<\\/s>`` and cannot be tokenized as a special token. Text that already looks escaped gets
an additional backslash, which keeps escaping reversible.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple


class GrammarError(ValueError):
    """Raised when a text does not conform to the template's grammar."""


class Turn(NamedTuple):
    role: str
    text: str


class Span(NamedTuple):
    """A range of zero-based code point offsets in rendered text. ``end`` is exclusive."""

    start: int
    end: int


class RenderedChat(NamedTuple):
    text: str
    loss_spans: list[Span]
    n_escaped: int


@dataclass(frozen=True)
class ChatTemplate:
    """Chat control strings: two delimiters for each known role and three for any other role."""

    begin: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[REPLY]", "</s>"),
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more and no backslash"
            )

    @cached_property
    def controls(self) -> list[str]:
        """All control strings, longest first."""
        controls = {
            self.begin,
            *self.other,
            *(tag for _, *tags in self.roles for tag in tags),
        }
        return sorted(controls - {""}, key=lambda control: (-len(control), control))

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.controls)))

    @cached_property
    def _lookalike(self) -> re.Pattern:
        """Regex for a control string's first character and an optional backslash after it.

        Also matches control strings that have already been escaped any number of times.
        """
        patterns = (
            f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in self.controls
        )
        return re.compile(f"({'|'.join(patterns)})\\\\?")

    def escape(self, text: str) -> str:
        return self._lookalike.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._lookalike.sub(r"\1", text)

    def parse(self, rendered: str) -> Iterator[tuple[Turn, Span]]:
        """Yield each unescaped turn with the span of its text. Continuations may omit ``begin``."""
        openers = {opener: (role, closer) for role, opener, closer in self.roles}
        pos = len(self.begin) if rendered.startswith(self.begin) else 0
        while pos < len(rendered):
            opener = self._control.match(rendered, pos)
            if opener and opener[0] in openers:
                (role, closer), pos = openers[opener[0]], opener.end()
            elif opener and opener[0] == self.other[0]:
                role_span, pos = self._up_to(self.other[1], rendered, opener.end())
                role, closer = (
                    self.unescape(rendered[role_span.start : role_span.end]),
                    self.other[2],
                )
            else:
                raise GrammarError(f"no turn starts at character {pos}")
            span, pos = self._up_to(closer, rendered, pos)
            yield Turn(role, self.unescape(rendered[span.start : span.end])), span

    def render(self, turns: Sequence[Turn], continued: bool = False) -> RenderedChat:
        """Render text that parses back to exactly ``turns``, escaping only where necessary.

        Turns are first rendered unescaped and parsed again. Those that fail the round trip are
        escaped, and the process repeats until the result matches. The loss mask comes from the
        final parse.
        """
        candidates, begin = list(turns), "" if continued else self.begin
        while True:
            text = begin + "".join(map(self._spell, candidates))
            parsed = self._try_parse(text)
            if [turn for turn, _ in parsed] == list(turns):
                spans = [span for turn, span in parsed if turn.role in self.loss_roles]
                return RenderedChat(
                    text, spans, sum(a != b for a, b in zip(candidates, turns))
                )
            escaped = [
                (
                    candidate
                    if self._reads_as(candidate, turn)
                    else Turn(*map(self.escape, turn))
                )
                for candidate, turn in zip(candidates, turns)
            ]
            if escaped == candidates:
                raise GrammarError(
                    "the template is ambiguous: escaping does not restore the turns"
                )
            candidates = escaped

    def _spell(self, turn: Turn) -> str:
        for role, opener, closer in self.roles:
            if role == turn.role:
                return opener + turn.text + closer
        return self.other[0] + turn.role + self.other[1] + turn.text + self.other[2]

    def _up_to(self, closer: str, rendered: str, start: int) -> tuple[Span, int]:
        match = self._control.search(rendered, start)
        if not match or match[0] != closer:
            raise GrammarError(
                f"the text at character {start} does not end with {closer}"
            )
        return Span(start, match.start()), match.end()

    def _try_parse(self, rendered: str) -> list[tuple[Turn, Span]]:
        try:
            return list(self.parse(rendered))
        except GrammarError:
            return []

    def _reads_as(self, candidate: Turn, expected: Turn) -> bool:
        return [turn for turn, _ in self._try_parse(self._spell(candidate))] == [
            expected
        ]
