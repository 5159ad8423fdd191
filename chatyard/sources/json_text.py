"""Split a raw JSON response body at chat boundaries, preserving each chat's original text."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

# Matches a complete string literal or a JSON structural character. A lone quote indicates a string
# that continues past the end of the buffer.
_JSON_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|["{}\[\],]', re.DOTALL)

BEFORE, CHAT, AFTER = "before", "chat", "after"


def split_body_by_chat(chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Incrementally split a chunked response body into ``(kind, text)`` segments.

    Yields the text ``before`` the chats (including the array's opening bracket), each ``chat``
    without its comma, and the text ``after`` the last chat. Only one segment is buffered at a time.
    The JSON is not validated: any remaining text, possibly the whole body, is yielded as ``after``.
    """
    buffer = ""
    scan_pos = 0
    depth = 0
    prev_token = ""
    kind = BEFORE
    for chunk in chunks:
        buffer, start = buffer + chunk, 0
        for match in _JSON_TOKEN_PATTERN.finditer(buffer, scan_pos):
            if (token := match[0]) == '"' or kind == AFTER:
                break
            scan_pos = match.end()
            if kind == CHAT and depth == 2 and token in ",]":
                yield CHAT, buffer[start : match.start()]
                start, kind = (
                    (scan_pos, CHAT) if token == "," else (match.start(), AFTER)
                )
            elif (
                kind == BEFORE
                and depth == 1
                and token == "["
                and _is_chats_key(prev_token)
            ):
                yield BEFORE, buffer[:scan_pos]
                start, kind = scan_pos, CHAT
            depth = depth + (token in "{[") - (token in "}]")
            prev_token = token
        buffer = buffer[start:]
        scan_pos = scan_pos - start
    yield AFTER, buffer


def _is_chats_key(token: str) -> bool:
    try:
        return json.loads(token) == "chats"
    except ValueError:
        return False
