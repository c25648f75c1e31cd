"""Words of a text as UTF-8 bytes.

All characters beyond ASCII belong to words here, and every byte of such a character is
above 127, so words can be cut on the encoded text.
"""

from __future__ import annotations

_LETTERS_AND_DIGITS = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz")
_LOWERED = bytes(range(256)).lower()
_WORD_BYTES = bytes(b if b in _LETTERS_AND_DIGITS or b > 127 else 32 for b in _LOWERED)


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and characters beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode("utf-8").translate(_WORD_BYTES).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of anything but spaces, tabs and line ends, with A-Z lower-cased."""
    return (text or "").encode("utf-8").lower().split()
