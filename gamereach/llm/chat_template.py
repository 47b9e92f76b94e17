r"""Chat template for rendering conversations as text and parsing them back.

    [SYS]Be brief.[/SYS][INST]Hello?[/INST][REPLY]Hello.</s>[ROLE]tool[/ROLE]42[END]

Text and roles are escaped by doubling backslashes and inserting a backslash after the first
character of each control string, as in ``<\/s>``. This ensures that control strings appear only
where the template emits them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

ASSISTANT = "assistant"
# Opening and closing delimiters per role. Other roles are named between ROLE_OPEN and ROLE_CLOSE.
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
OTHER_CLOSE = "[END]"
SEQUENCE_START = "<s>"
CONTROL_STRINGS = (
    *(delimiter for delimiters in TURN_DELIMITERS.values() for delimiter in delimiters),
    *(ROLE_OPEN, ROLE_CLOSE, OTHER_CLOSE, SEQUENCE_START),
)

_CONTROL = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_ROLES = {prefix: role for role, (prefix, _) in TURN_DELIMITERS.items()}


def escape(text: str) -> str:
    escaped = text.replace("\\", "\\\\")
    return _CONTROL.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", escaped)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's prefix, escaped text and suffix."""
    prefix, suffix = TURN_DELIMITERS.get(role) or (
        ROLE_OPEN + escape(role) + ROLE_CLOSE,
        OTHER_CLOSE,
    )
    return prefix, escape(text), suffix


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a rendered conversation."""
    parts = _CONTROL.split(formatted)
    for index in range(1, len(parts), 2):
        before, delimiter, after = parts[index - 1 : index + 2]
        if delimiter in _ROLES:
            yield _ROLES[delimiter], unescape(after)
        elif delimiter == ROLE_CLOSE:
            yield unescape(before), unescape(after)
