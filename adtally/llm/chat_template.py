"""Chat templates that delimit turns and escape special tokens in message text."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, permutations
from typing import NamedTuple

_DEFAULT_ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Conversation format: ``begin``, followed by each turn's text wrapped in its role's markers.

    A role missing from ``roles`` is written between the first two ``other_role`` markers, and the
    third closes its text. ``reserved`` lists additional strings to escape, such as the tokenizer's
    own special tokens.

    Escaping inserts a backslash after the first character of a special token, even if it already
    has backslashes there. This is reversible and leaves all other text unchanged.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=_DEFAULT_ROLE_MARKERS.copy
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        special_tokens = {*self.markers, *self.reserved}
        forbidden = {"\\", *(token[:1] for token in special_tokens)}
        if any(
            len(token) < 2 or not forbidden.isdisjoint(token[1:])
            for token in special_tokens
        ):
            raise ValueError(
                "the characters that open control strings must not occur inside any"
            )
        if any(
            token.startswith(other) for token, other in permutations(special_tokens, 2)
        ):
            raise ValueError("no control string may be the start of another")

    @cached_property
    def markers(self) -> list[str]:
        """The template's distinct begin and role markers."""
        return list(
            dict.fromkeys(chain([self.begin], *self.roles.values(), self.other_role))
        )

    def frame(self, role: str) -> tuple[str, str]:
        """Return the prefix and suffix that wrap this role's text."""
        before_role, after_role, suffix = self.other_role
        return self.roles.get(role) or (
            before_role + self.escape(role) + after_role,
            suffix,
        )

    def escape(self, text: str) -> str:
        """Escape all special tokens in the text."""
        return self._opening.sub(r"\1\\\2", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return self._opening.sub(lambda match: match[1] + match[2][1:], text)

    def parse(self, rendered: str) -> Iterator[Turn]:
        """Parse a rendered conversation into turns."""
        role_by_marker = {prefix: role for role, (prefix, _) in self.roles.items()}
        _, *parts = re.split(f"({'|'.join(map(re.escape, self.markers))})", rendered)
        for marker, content in zip(parts[::2], map(self.unescape, parts[1::2])):
            if marker == self.other_role[0]:
                role_by_marker[self.other_role[1]] = content
            elif marker in role_by_marker:
                yield Turn(role_by_marker[marker], content)

    @cached_property
    def _opening(self) -> re.Pattern:
        """Pattern matching a special token's first character and any backslashes after it."""
        special_tokens = [*self.markers, *self.reserved]
        first_chars = "".join(
            re.escape(char) for char in {token[0] for token in special_tokens}
        )
        tails = "|".join(
            rf"(?<={re.escape(t[0])})\\*{re.escape(t[1:])}" for t in special_tokens
        )
        return re.compile(rf"([{first_chars}])(?={tails})(\\*)")
