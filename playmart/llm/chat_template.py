"""A chat template that delimits turns so the rendered text can be parsed back losslessly."""

from __future__ import annotations

import re
from collections.abc import Iterator

# Opening and closing turn markers for each standard role.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Any other role is named explicitly: [ROLE]tool[TEXT]...[/ROLE].
OTHER_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    *[marker for pair in ROLE_MARKERS.values() for marker in pair],
    *OTHER_MARKERS,
)


def _compile_escape_pattern(escape_regex: str) -> re.Pattern:
    """Compile a regex matching a control string's first character followed by `escape_regex`.

    Any number of backslashes may precede the rest of the control string.
    """
    return re.compile(
        "|".join(
            rf"{re.escape(s[0])}{escape_regex}(?=\\*{re.escape(s[1:])})"
            for s in CONTROL_STRINGS
        )
    )


_UNESCAPED, _ESCAPED = _compile_escape_pattern(""), _compile_escape_pattern(r"\\")


def escape(text: str) -> str:
    """Insert a backslash after each control string's first character, even if already escaped."""
    return _UNESCAPED.sub(lambda match: match[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda match: match[0][0], text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's prefix, escaped text and suffix."""
    role_prefix, text_prefix, text_suffix = OTHER_MARKERS
    fallback_markers = role_prefix + escape(role) + text_prefix, text_suffix
    prefix, suffix = ROLE_MARKERS.get(role, fallback_markers)
    return prefix, escape(text), suffix


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn. Raise ValueError on malformed input."""
    pos = 0

    def read_delimited(prefix: str, suffix: str) -> str:
        nonlocal pos
        if not formatted.startswith(prefix, pos):
            raise ValueError(f"No turn starts at character {pos}")
        start = pos + len(prefix)
        end = formatted.index(suffix, start)
        pos = end + len(suffix)
        return unescape(formatted[start:end])

    role_prefix, text_prefix, text_suffix = OTHER_MARKERS
    while pos < len(formatted):
        for role, markers in ROLE_MARKERS.items():
            if formatted.startswith(markers[0], pos):
                yield role, read_delimited(*markers)
                break
        else:
            yield read_delimited(role_prefix, text_prefix), read_delimited(
                "", text_suffix
            )
