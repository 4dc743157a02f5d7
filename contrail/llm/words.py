"""Words of a text, cut at bytes: fast on long texts, and independent of the locale."""

from __future__ import annotations

import pyarrow as pa

#: Letters a-z, digits and every byte of a non-ASCII character stay, A-Z become a-z, the rest ends a word.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and non-ASCII characters; none for null."""
    return text.translate(_PLAIN).split() if text else []


def text_bytes(texts: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text of an Arrow column."""
    return texts.cast(pa.large_binary()).to_pylist()
