"""Chat template grammar with rendering, deterministic parsing and round-trip-safe escaping."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

HEADERS = {
    "system": "### System: ",
    "user": "### User: ",
    "assistant": "### Assistant: ",
}

Turn = tuple[str, str]


class GrammarError(ValueError):
    """Raised when text does not match the template grammar."""


class ParsedTurn(NamedTuple):
    """A turn's role and unescaped text, with the text's offsets in the rendered string."""

    role: str
    text: str
    start: int
    end: int


class Rendering(NamedTuple):
    """Rendered text, the turns parsed from it, and the number of turns that required escaping."""

    text: str
    turns: list[ParsedTurn]
    escaped: int


class ChatTemplate:
    """Renders and parses turns delimited by control strings. The grammar is::

        turn = (header | other_role ROLE role_end) TEXT turn_end separator

    Control strings within ROLE and TEXT must be escaped. The escape character applies only before
    another escape character or the first character of a control string; elsewhere it is literal.

    Args:
        headers: Mapping from each standard role to the header that starts its turns.
        other_role: Opening delimiter for any other role name, which is closed by ``role_end``.
    """

    def __init__(
        self,
        headers: Mapping[str, str] = HEADERS,
        other_role: str = "### Role: ",
        role_end: str = "</role>",
        turn_end: str = "</turn>",
        separator: str = "\n",
        escape: str = "\\",
    ) -> None:
        controls = [*headers.values(), other_role, role_end, turn_end]
        if len(escape) != 1 or any(escape in control for control in controls):
            raise ValueError(
                "the escape must be one character that no control string holds"
            )
        if sum(control in other for control in controls for other in controls) > len(
            controls
        ):
            raise ValueError("no control string may be empty or lie within another")
        self.headers = dict(headers)
        self.other_role = other_role
        self.role_end = role_end
        self.turn_end = turn_end
        self.separator = separator
        self.escape = escape
        self._roles = {header: role for role, header in headers.items()}

        escape_re = re.escape(escape)
        control_re = "|".join(map(re.escape, controls))
        escapable_re = (
            f"[{escape_re}{''.join(re.escape(control[0]) for control in controls)}]"
        )
        self._tokens = re.compile(
            f"{escape_re}(?P<literal>{escapable_re})|(?P<control>{control_re})"
        )
        # Positions at which to insert an escape character on the first and second escaping passes.
        self._remedies = (
            re.compile(rf"(?={control_re}|{escape_re}(?:{escapable_re}|\Z))"),
            re.compile(f"(?={escapable_re})"),
        )

    def render(self, turns: Sequence[Turn]) -> Rendering:
        """Render turns as text that parses back to exactly the same turns.

        Turns are first rendered verbatim. If the round trip fails, the offending turns are escaped
        progressively: first their control strings and ambiguous escape characters, then every
        character that could start a control string, which always succeeds.
        """
        verbatim = [self._write(turn, None) for turn in turns]
        rendered, escape_patterns = verbatim, iter(self._remedies)
        while (parsed := self._recover(text := "".join(rendered), turns)) is None:
            escape_pattern = next(escape_patterns)
            rendered = [
                (
                    turn_text
                    if self._recover(turn_text, [turn])
                    else self._write(turn, escape_pattern)
                )
                for turn_text, turn in zip(rendered, turns)
            ]
        return Rendering(text, parsed, sum(a != b for a, b in zip(rendered, verbatim)))

    def parse(self, text: str) -> list[ParsedTurn]:
        """Parse rendered text into turns in a single left-to-right pass."""
        turns, pos = [], 0
        while pos < len(text):
            token = self._tokens.match(text, pos)
            header = token and token["control"]
            if header == self.other_role:
                role, start = self._read(text, token.end(), self.role_end)
            elif header in self._roles:
                role, start = self._roles[header], token.end()
            else:
                raise GrammarError(f"no turn begins at character {pos}")
            content, pos = self._read(text, start, self.turn_end)
            turns.append(ParsedTurn(role, content, start, pos - len(self.turn_end)))
            if not text.startswith(self.separator, pos):
                raise GrammarError(f"the separator is missing at character {pos}")
            pos += len(self.separator)
        return turns

    def unescape(self, escaped_text: str) -> str:
        """Remove escaping from a single turn's rendered text."""
        return self._tokens.sub(
            lambda token: token["literal"] or token[0], escaped_text
        )

    def _write(self, turn: Turn, escape_pattern: re.Pattern | None) -> str:
        role, text = turn
        header = dict(self.headers).get(role)
        if escape_pattern:
            role, text = (
                escape_pattern.sub(lambda _: self.escape, field) for field in turn
            )
        header = header or self.other_role + role + self.role_end
        return header + text + self.turn_end + self.separator

    def _recover(
        self, text: str, expected_turns: Sequence[Turn]
    ) -> list[ParsedTurn] | None:
        """Return the parsed turns if they match ``expected_turns``, otherwise None."""
        try:
            parsed = self.parse(text)
        except GrammarError:
            return None
        return parsed if [turn[:2] for turn in parsed] == list(expected_turns) else None

    def _read(self, text: str, start: int, terminator: str) -> tuple[str, int]:
        """Return the unescaped field at ``start`` and the offset just past its terminator."""
        token = next(
            (t for t in self._tokens.finditer(text, start) if t["control"]), None
        )
        if token is None or token[0] != terminator:
            raise GrammarError(
                f"the field at character {start} does not end with {terminator}"
            )
        return self.unescape(text[start : token.start()]), token.end()
