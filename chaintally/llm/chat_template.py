"""Render and parse the chat template: ``<|im_start|>role\\ntext<|im_end|>\\n`` for each turn.

Every special token begins with ``<|``. Escaping inserts an extra backslash wherever those two
characters are separated by zero or more backslashes. This is reversible and prevents message text
from injecting a turn. Roles are percent-encoded to keep them on one line.
"""

import re
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# One token each for the start marker, the end marker and the trailing newline.
MARKUP_TOKENS = 3

_ESCAPE_PATTERN = re.compile(r"<(\\*)\|")
_UNESCAPE_PATTERN = re.compile(r"<\\(\\*)\|")
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"<\1|", text)


def render_turn(role: str, text: str) -> str:
    return f"{TURN_START}{quote(role)}\n{escape(text)}{TURN_END}"


def get_text_span(rendered_turn: str) -> tuple[int, int]:
    """Return the start and end offsets of the escaped text in a rendered turn."""
    return rendered_turn.index("\n") + 1, len(rendered_turn) - len(TURN_END)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Return the role and unescaped text of each turn."""
    return [
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted_text)
    ]
