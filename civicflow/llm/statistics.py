"""Counts that describe a text's shape, for quality rules and classifiers."""

from __future__ import annotations

import numpy as np

NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
         "upper", "digits", "marks", "distinct_words", "doubled_words")

BLANKS = b" \t\n\x0b\f\r"
SYMBOLS = b"#*$%&|<>"


def _of(chars: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(chars, np.uint8), minlength=256)


#: Which byte values count as what. Continuation bytes do not start a character.
CLASSES = np.stack([
    np.r_[np.ones(128), np.zeros(64), np.ones(64)] - _of(BLANKS), _of(SYMBOLS),
    _of(bytes(range(65, 91))), _of(b"0123456789"),
    _of(bytes(b for b in range(33, 127) if not chr(b).isalnum()))]).astype(np.int64)

#: Words in a window that counts as repeated when it stands in the text twice.
REPEATED = 8
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def measure(text: str) -> tuple[int, ...]:
    """The counts called ``NAMES`` over the whole text.

    Words are separated by ASCII white space; ``word_chars`` are their code
    points. ``n_dup_lines`` are lines with a word that equal an earlier line,
    ``n_repeat_words`` the words in 8-word windows that stand in the text at
    least twice, ``doubled_words`` those that equal the word before.
    """
    data = text.encode()
    word_chars, symbols, upper, digits, marks = (CLASSES @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)).tolist()
    words = data.split()
    if not words:
        return (0,) * len(NAMES)
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    lines = [line for line in data.split(b"\n") if line.strip(BLANKS)]
    return (len(h), word_chars, symbols, len(lines) - len(set(lines)), _repeated(h), upper, digits, marks,
            len(set(words)), int((h[1:] == h[:-1]).sum()))


def _repeated(h: np.ndarray) -> int:
    if len(h) <= REPEATED:
        return 0
    windows, width = h, 1
    while width < REPEATED:
        windows = windows[:-width] * MIX[width.bit_length() - 1] + windows[width:]
        windows ^= windows >> np.uint64(31)
        width *= 2
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    edges = np.zeros(len(h) + 1, np.int64)
    edges[:len(found)] += found
    edges[REPEATED:REPEATED + len(found)] -= found
    return int((np.cumsum(edges[:-1]) > 0).sum())
