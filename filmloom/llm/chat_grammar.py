"""Chat template grammar, with a turn renderer and a deterministic parser that inverts it.

    conversation := turn*
    turn         := "<s><<SYS>>" text "<</SYS>>"                       system
                  | "<s>[INST] " text " [/INST]"                       user
                  | "[REPLY] " text "</s>"                             assistant
                  | "[ROLE] " text " [/ROLE]" text "</s>"              any other role, by name

``text`` never contains a control token. Within it, ``&#38;``, ``&#60;`` and ``&#91;`` are the
escape sequences for ``&``, ``<`` and ``[``.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    """A parsed turn. ``start`` and ``end`` are the offsets of its escaped text in the input."""

    role: str
    text: str
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """Raised when a string is not a valid sequence of turns."""


class ChatTemplate:
    """Per-role turn delimiters, built from control tokens that must not appear in turn text.

    ``other_marks`` holds the delimiters for roles not in ``marks``: before the role name, between
    the name and the text, and after the text. No opening delimiter may be a prefix of another, and
    all remaining delimiters must contain a control token.
    """

    def __init__(
        self,
        marks: Mapping[str, tuple[str, str]],
        other_marks: tuple[str, str, str],
        controls: Sequence[str],
    ):
        self._marks = dict(marks)
        self._other_marks = other_marks
        self._control = re.compile("|".join(map(re.escape, controls)))
        special_chars = sorted({"&", *(control[0] for control in controls)})
        self._reference = re.compile(
            f"&#({'|'.join(str(ord(char)) for char in special_chars)});"
        )
        # Escaping levels, in order: none, ambiguous characters only, all special characters.
        self._escapes = [
            None,
            re.compile(f"(?={self._control.pattern}|{self._reference.pattern})(?s:.)"),
            re.compile("|".join(map(re.escape, special_chars))),
        ]

    def render(self, role: str, text: str) -> tuple[str, Turn]:
        """Render one turn with the lowest escaping level that round-trips exactly.

        The parser is stateless between turns, so concatenated turns also round-trip.
        """
        for escape_pattern in self._escapes:
            escaped_role, escaped_text = (
                (
                    escape_pattern.sub(lambda match: f"&#{ord(match[0])};", part)
                    if escape_pattern
                    else part
                )
                for part in (role, text)
            )
            prefix, separator, suffix = self._other_marks
            opening, closing = self._marks.get(role) or (
                prefix + escaped_role + separator,
                suffix,
            )
            rendered = opening + escaped_text + closing
            try:
                turns = list(self.parse(rendered))
            except ChatSyntaxError:
                continue
            if [(turn.role, turn.text) for turn in turns] == [(role, text)]:
                return rendered, turns[0]
        raise ChatSyntaxError(
            f"The template cannot express a turn of the role {role!r}"
        )

    def parse(self, rendered: str) -> Iterator[Turn]:
        """Parse rendered text into turns in a single left-to-right pass."""
        pos = 0
        while pos < len(rendered):
            role, start, closing = self._open_turn(rendered, pos)
            end = self._end_of_text(rendered, start, closing)
            yield Turn(role, self.unescape(rendered[start:end]), start, end)
            pos = end + len(closing)

    def unescape(self, text: str) -> str:
        """Replace escape sequences with the characters they represent."""
        return self._reference.sub(lambda match: chr(int(match[1])), text)

    def _open_turn(self, rendered: str, pos: int) -> tuple[str, int, str]:
        for role, (opening, closing) in self._marks.items():
            if rendered.startswith(opening, pos):
                return role, pos + len(opening), closing
        prefix, separator, suffix = self._other_marks
        if not rendered.startswith(prefix, pos):
            raise ChatSyntaxError(f"No turn starts at character {pos}")
        start = pos + len(prefix)
        end = self._end_of_text(rendered, start, separator)
        return self.unescape(rendered[start:end]), end + len(separator), suffix

    def _end_of_text(self, rendered: str, start: int, closing: str) -> int:
        """Return the text's end offset. The next control token must be part of ``closing``."""
        control_match = self._control.search(rendered, start)
        end = (
            control_match.start() - self._control.search(closing).start()
            if control_match
            else -1
        )
        if end < start or not rendered.startswith(closing, end):
            raise ChatSyntaxError(
                f"The text from character {start} does not end in {closing!r}"
            )
        return end


INSTRUCT_TEMPLATE = ChatTemplate(
    marks={
        "system": ("<s><<SYS>>", "<</SYS>>"),
        "user": ("<s>[INST] ", " [/INST]"),
        "assistant": ("[REPLY] ", "</s>"),
    },
    other_marks=("[ROLE] ", " [/ROLE]", "</s>"),
    controls="<s> </s> <<SYS>> <</SYS>> [INST] [/INST] [REPLY] [ROLE] [/ROLE]".split(),
)
