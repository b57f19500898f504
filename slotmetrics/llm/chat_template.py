"""Render conversation turns as text, escaping delimiters so that content cannot inject or terminate a turn."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, the role, ``separator``, the text, ``closing`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after a delimiter's first character.
    """

    opening: str = "### "
    separator: str = ":\n"
    closing: str = "</turn>"

    def __post_init__(self):
        if any(
            len(delimiter) < 2 or "\\" in delimiter
            for delimiter in (self.opening, self.separator, self.closing)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for delimiter in (self.separator, self.closing):
            if any(
                delimiter.endswith(delimiter[:length])
                for length in range(1, len(delimiter))
            ):
                raise ValueError(
                    f"{delimiter!r} ends as it begins, so the end of a text could not be told"
                )

    def render(self, role: str, text: str) -> tuple[str, int, int]:
        """Return the rendered turn and the start and end offsets of its escaped body."""
        header = (
            self.opening
            + _escape(role, self.opening, self.separator, self.closing)
            + self.separator
        )
        body = _escape(text, self.opening, self.closing)
        return f"{header}{body}{self.closing}\n", len(header), len(header) + len(body)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn. Raises ``ValueError`` unless the input consists of complete turns."""
        start = 0
        while start < len(formatted):
            if not formatted.startswith(self.opening, start):
                raise ValueError(f"no turn begins at {start}")
            role_end = formatted.index(self.separator, start + len(self.opening))
            body_end = formatted.index(self.closing, role_end + len(self.separator))
            role = formatted[start + len(self.opening) : role_end]
            body = formatted[role_end:body_end]
            yield unescape(role), unescape(body.removeprefix(self.separator))
            start = body_end + len(self.closing) + 1


def unescape(text: str) -> str:
    """Restore an escaped role or text to its original form."""
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def _escape(text: str, *delimiters: str) -> str:
    text = text.replace("\\", "\\\\")
    if any(delimiter in text for delimiter in delimiters):
        text = re.sub(
            f"(?s)(?={'|'.join(map(re.escape, delimiters))})(.)", r"\1\\", text
        )
    return text
