"""Words of a text, shared by the operators that work on word sequences.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
Working on UTF-8 bytes keeps this exact: every byte of a non-ASCII character is above 0x7F,
so a byte table can fold case and blank out separators in one pass.
"""

from __future__ import annotations

_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` in order, as UTF-8 bytes; none for NULL."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []
