"""Sparse hashed words and structure statistics of whole texts, for the text classifiers."""

from __future__ import annotations

import numpy as np

from cohortforge.llm.common import LETTERS, NOT_BLANK, Hasher, distinct_in_document, words

STATISTICS = ("log_bytes", "log_words", "word_length", "upper", "digits", "signs", "beyond_ascii", "lines",
              "distinct_words", "repeated_next", "signs_in_words", "line_length")
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


def hashed_words(data: np.ndarray, offsets: np.ndarray, bits: int, prefix: int = 0
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Document and feature number of the distinct words (runs of letters, lower case) of every text.

    With ``prefix``, the first so many bytes of every longer word are a feature too.
    """
    hasher = Hasher(data, fold_case=True)
    start, end, doc = words(data, offsets, LETTERS)
    value = hasher(start, end)
    if prefix:
        long = end - start > prefix
        value = np.concatenate([value, ~hasher(start[long], start[long] + prefix)])
        doc = np.concatenate([doc, doc[long]])
    doc, value = distinct_in_document(doc, value)
    return doc, (value >> np.uint64(52 - bits)).astype(np.int64)


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for every text; empty texts have zeros."""
    count, size = len(offsets) - 1, np.diff(offsets).astype(float)
    start, end, doc = words(data, offsets, NOT_BLANK)
    value = Hasher(data)(start, end)

    def share(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(size, 1)

    def per_word(weights: np.ndarray) -> np.ndarray:
        return np.bincount(doc, weights, count) / np.maximum(n_words, 1)

    n_words = np.bincount(doc, minlength=count).astype(float)
    same = np.zeros(len(doc), bool)
    same[1:] = (doc[1:] == doc[:-1]) & (value[1:] == value[:-1])
    sign = ~LETTERS[data] & NOT_BLANK[data]
    lines = share(data == 10)
    distinct = np.bincount(distinct_in_document(doc, value)[0], minlength=count)
    odd_end = sign[end - 1] & np.where(end - start > 1, sign[end - 2], True) if len(end) else np.zeros(0)
    return np.stack([
        np.log1p(size), np.log1p(n_words), per_word((end - start).astype(float)), share(_UPPER[data]),
        share(_DIGIT[data]), share(sign), share(data > 127), lines, distinct / np.maximum(n_words, 1),
        per_word(same.astype(float)), per_word(odd_end.astype(float)), np.log1p(size / (1 + lines * size)),
    ], axis=1)
