"""A chat template that delimits turns with markers, escaping them in text to prevent injection."""

import re
from collections.abc import Iterable, Iterator, Mapping

ASSISTANT = "assistant"

# Opening and closing turn markers for each role.
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ASST]", "</s>"),
}
# Any other role is rendered by name, as in [ROLE]tool[TEXT]...[/ROLE].
OTHER_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")

# Markers matching this pattern can't overlap each other or span the end of a message's text.
_MARKER_PATTERN = re.compile(r"\[[^\[\]<>&]+\]|<[^\[\]<>&]+>")
_CHAR_REFERENCE_PATTERN = re.compile(r"&#([0-9]+);")


class ChatTemplate:
    """Renders turns and parses them back.

    In message text, the first character of a marker is escaped as a character reference, like
    `&#91;INST]`, and so is the ampersand of a literal `&#`. Escaping is lossless and leaves no
    markers in the text.
    """

    def __init__(
        self, start: str = "<s>", turns: Mapping[str, tuple[str, str]] = TURN_MARKERS
    ):
        self.start, self.turns = start, dict(turns)
        self._roles = {opening: role for role, (opening, _) in turns.items()}
        closing_markers = {closing for _, closing in turns.values()}
        markers = {start, *OTHER_ROLE_MARKERS, *self._roles, *closing_markers}
        if not all(map(_MARKER_PATTERN.fullmatch, markers)):
            raise ValueError("a marker must be a name in square or angle brackets")
        if len(markers) != 1 + len(OTHER_ROLE_MARKERS) + len(turns) + len(
            closing_markers
        ):
            raise ValueError("only markers that close a turn may be used twice")
        any_marker = "|".join(map(re.escape, sorted(markers)))
        self._marker = re.compile(f"({any_marker})")
        self._unsafe = re.compile(f"&#|{any_marker}")

    def escape(self, text: str) -> str:
        """Escape every marker and literal `&#` in `text`."""
        return self._unsafe.sub(
            lambda match: f"&#{ord(match[0][0])};{match[0][1:]}", text
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Decode the character references written by `escape`."""
        return _CHAR_REFERENCE_PATTERN.sub(lambda match: chr(int(match[1])), text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered (role, text) turns and the code point spans of assistant messages."""
        rendered = [self.start]
        spans = []
        offset = len(self.start)
        for role, text in turns:
            opening, closing = self.turns.get(role) or self._spell_out(role)
            body = self.escape(text)
            if role == ASSISTANT:
                spans.append((offset + len(opening), offset + len(opening) + len(body)))
            rendered.append(opening + body + closing)
            offset += len(rendered[-1])
        return "".join(rendered), spans

    def _spell_out(self, role: str) -> tuple[str, str]:
        role_marker, text_marker, closing = OTHER_ROLE_MARKERS
        return role_marker + self.escape(role) + text_marker, closing

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Parse rendered text back into (role, text) turns."""
        fields = self._marker.split(rendered)
        for before, marker, after in zip(fields[::2], fields[1::2], fields[2::2]):
            if marker in self._roles:
                yield self._roles[marker], self.unescape(after)
            elif marker == OTHER_ROLE_MARKERS[1]:
                yield self.unescape(before), self.unescape(after)
