"""Declarative chat templates: role markers, allowed role transitions and escaping."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

ESCAPE = "\\"
_ESCAPE_PATTERN = re.compile(r"\\(.?)", re.DOTALL)


@dataclass(frozen=True)
class RoleFormat:
    """A role's opening and closing markers, and whether its text and closing marker are included in the loss."""

    opening: str
    closing: str
    loss: bool = False
    loss_on_closing: bool = False


class ParsedTurn(NamedTuple):
    """A turn parsed from formatted text, with its end offset in that text."""

    role: str
    text: str
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format and the finite-state machine that validates role order.

    ``transitions`` maps a state and the next role to the next state. A conversation begins in
    ``start`` and must end in a ``final`` state. Unknown roles use the ``other`` format, with the role
    name and ``name_end`` after the opening marker, so that even invalid conversations can be parsed.
    """

    roles: Mapping[str, RoleFormat]
    transitions: Mapping[str, Mapping[str, str]]
    start: str
    final: frozenset[str]
    other: RoleFormat
    name_end: str
    prefix: str = ""

    def __post_init__(self) -> None:
        openings = [
            role_format.opening for role_format in (*self.roles.values(), self.other)
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("every role needs an opening marker of its own")
        for marker in self.markers:
            if (
                len(marker) < 2
                or ESCAPE in marker
                or any(marker in other for other in self.markers - {marker})
            ):
                raise ValueError(
                    f"marker {marker!r} is too short, holds a backslash or is part of another"
                )

    @cached_property
    def markers(self) -> frozenset[str]:
        pairs = (
            (role_format.opening, role_format.closing)
            for role_format in (*self.roles.values(), self.other)
        )
        return frozenset({self.name_end, self.prefix or self.name_end}.union(*pairs))

    def after(self, state: str, role: str) -> str | None:
        """Return the next state after a ``role`` turn, or None if the role is not allowed in ``state``."""
        return self.transitions.get(state, {}).get(role)

    def escape(self, text: str, closing: str) -> str:
        """Escape ``text`` by doubling backslashes and inserting one after the first character of every marker.

        This includes markers that start in ``text`` and are completed by the following ``closing`` marker.
        """
        text = text.replace(ESCAPE, ESCAPE * 2)
        parts = []
        offset = 0
        text_with_closing = text + closing
        while (
            match_start := self._marker.search(text_with_closing, offset).start()
        ) < len(text):
            parts.append(text[offset : match_start + 1])
            offset = match_start + 1
        return ESCAPE.join([*parts, text[offset:]])

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Return a turn's opening, escaped text and closing segments, each with its loss flag."""
        role_format = self.roles.get(role, self.other)
        name = (
            ""
            if role in self.roles
            else self.escape(role, self.name_end) + self.name_end
        )
        body = self.escape(text, role_format.closing)
        return [
            (role_format.opening + name, False),
            (body, role_format.loss),
            (role_format.closing, role_format.loss_on_closing),
        ]

    def parse(self, formatted: str) -> Iterator[ParsedTurn]:
        """Yield the complete turns in formatted text, using only its markers to find them."""
        role, closing, offset = None, None, 0
        for match in self._marker.finditer(formatted):
            marker = match[0]
            preceding_text = formatted[offset : match.start()]
            offset = match.end()
            if marker == closing and role is None:
                role = self.unescape(preceding_text)
                closing = self.other.closing
            elif marker == closing:
                yield ParsedTurn(role, self.unescape(preceding_text), offset)
                role, closing = None, None
            elif closing or preceding_text or marker not in self._openings:
                raise ValueError(f"unexpected text or marker before character {offset}")
            else:
                role, closing = self._openings[marker]

    @cached_property
    def _marker(self) -> re.Pattern[str]:
        return re.compile("|".join(map(re.escape, sorted(self.markers))))

    @cached_property
    def _openings(self) -> dict[str, tuple[str | None, str | None]]:
        """Map each marker allowed between turns to its role and the next expected marker."""
        role_openings = {
            role_format.opening: (role, role_format.closing)
            for role, role_format in self.roles.items()
        }
        return {
            self.prefix: (None, None),
            self.other.opening: (None, self.name_end),
            **role_openings,
        }


# An optional system turn, then alternating user and assistant turns, ending with an assistant turn.
INSTRUCTION_TEMPLATE = ChatTemplate(
    prefix="<s>",
    roles={
        "system": RoleFormat("<<SYS>>", "<</SYS>>"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[ANSWER]", "</s>", loss=True),
    },
    other=RoleFormat("[ROLE]", "[/TURN]"),
    name_end="[/ROLE]",
    start="opened",
    transitions={
        "opened": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final=frozenset({"answered"}),
)
