"""Numeric profiles of whole texts for the classifiers and topics of this package."""

from __future__ import annotations

import numpy as np

GRAM_CLASSES = 1024
PIECE_BYTES = 1 << 20
#: Classes of bytes whose shares describe a page's layout.
BYTE_CLASSES = (b"\n", b" \t\r", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz",
                b".,;:!?'\"()-")
CLASS_OF_BYTE = np.full(256, len(BYTE_CLASSES), np.intp)
for number, members in enumerate(BYTE_CLASSES):
    CLASS_OF_BYTE[list(members)] = number
CLASS_OF_BYTE[128:] = len(BYTE_CLASSES) + 1
LAYOUT_VALUES = len(BYTE_CLASSES) + 4


def text_pieces(text: str | None, overlap: int):
    """The UTF-8 bytes of a text in arrays of bounded size that overlap."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    for start in range(0, len(data), PIECE_BYTES):
        yield data[start:start + PIECE_BYTES + overlap]


def gram_profile(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed runs of three bytes: a vector of length 1, or zero for short texts."""
    counts = np.zeros(GRAM_CLASSES)
    for piece in text_pieces(text, 2):
        if len(piece) > 2:
            b = piece.astype(np.uint32)
            code = (b[:-2] * 2654435761 + b[1:-1] * 40503 * 65537 + b[2:] * 2246822519) >> 22
            counts += np.bincount(code, minlength=GRAM_CLASSES)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def layout_profile(text: str | None) -> np.ndarray:
    """Shares of byte classes, and the logarithms of the length and of the mean line length."""
    counts = np.zeros(len(BYTE_CLASSES) + 2)
    for piece in text_pieces(text, 0):
        counts += np.bincount(CLASS_OF_BYTE[piece], minlength=len(counts))
    total = counts.sum()
    return np.concatenate([counts / max(1, total), [np.log1p(total), np.log1p(total / (1 + counts[0]))]]).astype(np.float32)
