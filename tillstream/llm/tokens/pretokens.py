"""Vectorized pre-tokenization: find where byte-level BPE splits texts before merging.

A pre-token is an English contraction, or a run of letters, numbers, whitespace or other characters.
A run includes one leading space, and the last character of a whitespace run is split off when more
text follows.
"""

import sys
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

from tillstream.llm.arrays import is_run_start

OTHER, LETTER, NUMBER, SPACE = range(4)
CHAR_CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

CODE_POINTS_PER_PAGE = 0x800


def pretoken_starts(text: str, is_doc_start: np.ndarray) -> np.ndarray:
    """Return a character mask of pre-token starts. `is_doc_start` marks where each text begins."""
    codes = _code_points(text)
    classes = _classify_code_points(codes)
    starts = is_run_start(classes) | is_doc_start
    last_spaces = np.flatnonzero(
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_doc_start[1:]
    )
    starts[last_spaces] = True
    starts[last_spaces[codes[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(starts & (codes == ord("'")))
    lookahead = np.append(np.where(is_doc_start, 0, codes), [0, 0])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[lookahead[matches + offset] == ord(letter)]
        match_ends = matches + 1 + len(suffix)
        starts[matches + 1] = False
        starts[match_ends[match_ends < len(codes)]] = True
    return starts


def _classify_code_points(codes: np.ndarray) -> np.ndarray:
    table = np.zeros(
        ((sys.maxunicode + 1) // CODE_POINTS_PER_PAGE, CODE_POINTS_PER_PAGE), np.uint8
    )
    for page in np.flatnonzero(np.bincount(codes // CODE_POINTS_PER_PAGE)).tolist():
        table[page] = _classify_unicode_page(page)
    return table.ravel()[codes]


@cache
def _classify_unicode_page(page: int) -> np.ndarray:
    """Classify code points with `tokenizers`; other libraries may use another Unicode version."""
    characters = "".join(
        map(chr, range(page * CODE_POINTS_PER_PAGE, (page + 1) * CODE_POINTS_PER_PAGE))
    )
    classes = np.full(CODE_POINTS_PER_PAGE, OTHER, np.uint8)
    for char_class, pattern in CHAR_CLASS_PATTERNS.items():
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            characters
        )
        classes[_code_points(matched_chars) % CODE_POINTS_PER_PAGE] = char_class
    return classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
