"""Splitting UTF-8 text into terms: runs of letters A-Z in lower case and characters outside ASCII, digits if asked for."""

from __future__ import annotations


def term_table(digits: bool) -> bytes:
    """A byte translation that blanks what parts terms; every byte of a character outside ASCII belongs to a term."""
    kept = [bytes([b]) if b >= 0x80 or (digits and chr(b).isdigit()) else b" " for b in range(256)]
    for b in b"abcdefghijklmnopqrstuvwxyz":
        kept[b] = kept[b - 32] = bytes([b])
    return b"".join(kept)


def terms(text: bytes | None, table: bytes) -> list[bytes]:
    """The terms of a text in order, repeats included; null has none."""
    return text.translate(table).split() if text else []
