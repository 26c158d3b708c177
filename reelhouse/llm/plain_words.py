"""Fast separation of texts into letters, on whole texts at a time."""

from __future__ import annotations

from reelhouse.functions.shipping import ship_by_value

ship_by_value(__name__)

# ASCII digits, marks and control characters become spaces; bytes of other characters stay.
TO_SPACES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def spaced_letters(text: str) -> str:
    """``text`` with a space for every ASCII character that is no letter."""
    return text.encode().translate(TO_SPACES).decode()
