"""What several operators on document texts share."""

from __future__ import annotations

import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""A word: a run of anything but space, tab, LF, VT, FF and CR."""


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; a null text is an empty one.

    ``bytes.split()`` then splits at exactly the characters that
    ``WORD_PATTERN`` leaves out, and ``bytes.lower()`` changes A-Z only.
    """
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
