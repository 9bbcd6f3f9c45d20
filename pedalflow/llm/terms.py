"""Terms of whole texts: maximal runs of letters (and digits, if wanted), where every non-ASCII character counts as a letter."""

from __future__ import annotations


def _folding(digits: bool) -> bytes:
    """For each byte of UTF-8 what it becomes: A-Z lower-cased, other bytes of terms unchanged, the rest a blank."""

    def folded(byte: int) -> int:
        kept = byte >= 128 or chr(byte).isalpha() or (digits and chr(byte).isdigit())
        return ord(chr(byte).lower()) if kept and byte < 128 else byte if kept else ord(" ")

    return bytes(map(folded, range(256)))


LETTERS, LETTERS_AND_DIGITS = _folding(False), _folding(True)


def terms_of(text: bytes | None, folding: bytes) -> list[bytes]:
    """All terms of a UTF-8 text in order, with repeats; none for null."""
    return (text or b"").translate(folding).split()
