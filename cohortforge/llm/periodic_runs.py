"""Find stretches of words that repeat with a fixed period, and cut them down to their first period.

A run is a longest possible stretch whose words are each equal to the word ``q`` places
on, for its smallest such period q. Words become whole numbers, and a slice of
documents is one row of them, with a number of its own after each document.

* **Grid.** Within a run of period p, stretches of words equal to those p on are at least
  twice as long as the step between the grid's points for p, so one of the points starts
  a match of a step's length. Over all periods the grid has about n log n points; nearly
  all of them fail on their first words.
* **How far two places agree.** Only suffixes whose place modulo 13 is 0, 1, 3 or 9 are
  sorted. Every pair of places reaches such a pair after at most 12 words, which are compared one by
  one. From there the answer is the least common prefix between their ranks, which a
  sparse table gives at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortforge.llm.common import Hasher, text_slices, words
from cohortforge.session import ship_package

MODULUS = 13
COVER = np.array([0, 1, 3, 9])
IN_COVER = np.isin(np.arange(MODULUS), COVER)
# The fewest words after which two places, given modulo 13, are both in the cover.
SHIFT = np.array([[next(d for d in range(MODULUS) if IN_COVER[(a + d) % MODULUS] and IN_COVER[(b + d) % MODULUS])
                   for b in range(MODULUS)] for a in range(MODULUS)])


def _ranked(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by these keys, first key first, and each row's rank; equal rows share one."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    return order, rank


class CommonPrefixes:
    """How many words two places of a row of numbers have in common from there on."""

    def __init__(self, codes: np.ndarray):
        """``codes`` ends with a number that occurs nowhere else."""
        self.codes = np.concatenate([codes, np.full(2 * MODULUS, -1)])  # nothing beyond the end
        places = np.flatnonzero(IN_COVER[np.arange(len(codes)) % MODULUS])
        self.sample = np.full(len(codes) + MODULUS + 1, -1)
        self.sample[places] = np.arange(len(places))
        order, rank = _ranked(*(self.codes[places + i] for i in range(MODULUS)))
        ranks, reach = [rank], MODULUS
        while len(rank) and rank.max() < len(rank) - 1:  # a sampled place plus the reach is sampled too
            order, rank = _ranked(rank, self._rank_at(rank, places + reach))
            ranks.append(rank)
            reach *= 2
        self.rank = rank
        self.table = [self._neighbours(places[order], ranks)]
        while 2 << (len(self.table) - 1) <= len(self.table[0]):
            last, half = self.table[-1], 1 << (len(self.table) - 1)
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _rank_at(self, rank: np.ndarray, places: np.ndarray) -> np.ndarray:
        sample = self.sample[np.minimum(places, len(self.sample) - 1)]
        return np.where(sample >= 0, rank[sample], -1)

    def _neighbours(self, places: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """The common prefix of each sorted suffix and the next, by the widest ranks that agree, then word by word."""
        a, b = places[:-1].copy(), places[1:].copy()
        start = a.copy()
        for level in range(len(ranks) - 1, -1, -1):
            one, other = self._rank_at(ranks[level], a), self._rank_at(ranks[level], b)
            step = np.where((one == other) & (one >= 0), MODULUS << level, 0)
            a, b = a + step, b + step
        return a - start + self._by_word(a, b, np.full(len(a), MODULUS))

    def _by_word(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from places ``a`` and ``b`` on, up to ``most``."""
        count, going = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(going):
            going = going[count[going] < most[going]]
            going = going[self.codes[a[going] + count[going]] == self.codes[b[going] + count[going]]]
            count[going] += 1
        return count

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from each place of ``a`` and the different place of ``b`` on."""
        shift = SHIFT[a % MODULUS, b % MODULUS]
        out = self._by_word(a, b, shift)
        far = np.flatnonzero(out == shift)
        one = self.rank[self.sample[a[far] + shift[far]]]
        other = self.rank[self.sample[b[far] + shift[far]]]
        low, high = np.minimum(one, other), np.maximum(one, other)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            table = self.table[k]
            out[far[at]] += np.minimum(table[low[at]], table[high[at] - (1 << k)])
        return out


def find_runs(codes: np.ndarray, ends: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """Runs of at least ``least`` words and ``times`` periods in documents of numbered words.

    ``codes`` holds the documents back to back, each closed by a number that occurs once;
    ``ends`` has those numbers' places. Returns rows of start, end and period by start, then period.
    """
    longest = int(np.diff(ends, prepend=-1).max(initial=1)) - 1
    found = []
    for period in range(1, longest // times + 1):
        match = max(least - period, (times - 1) * period)  # words of a run that equal the word a period on
        step = (match + 1) // 2
        point = codes[:-period:step] == codes[period::step]
        point = np.flatnonzero(point) * step
        # The next words of the step's length drop nearly all chance matches before any sorting.
        for ahead in range(1, min(match - step + 1, 4)):
            if not len(point):
                break
            point = point[codes[np.minimum(point + period + ahead, len(codes) - 1)] == codes[point + ahead]]
        if len(point):
            found.append((point, np.full(len(point), period), np.full(len(point), match)))
    if not found:
        return np.zeros((0, 3), np.int64)
    point, period, match = (np.concatenate(x) for x in zip(*found, strict=True))
    doc = np.searchsorted(ends, point)
    within = point + period < ends[doc]
    point, period, match, doc = point[within], period[within], match[within], doc[within]
    if not len(point):
        return np.zeros((0, 3), np.int64)
    # Sort the suffixes of the documents with such places only.
    kept = np.unique(doc)
    begins = np.concatenate([[0], ends[:-1] + 1])
    sizes = ends[kept] + 1 - begins[kept]
    moved = np.cumsum(sizes) - sizes
    own = codes[np.repeat(begins[kept] - moved, sizes) + np.arange(sizes.sum())]
    which = np.searchsorted(kept, doc)
    back, first = (begins[kept] - moved)[which], moved[which]
    point = point - back
    common = CommonPrefixes(own)
    ahead = common(point, point + period)
    fits = ahead >= match // 2
    # Points of one run stop at the same word; the first of them has the shortest way back to its start.
    rows = np.stack([period, point + ahead, point, match, first, back], axis=1)[fits]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    period, stop, point, match, first, back = rows[new].T
    low, high = np.zeros(len(point), np.int64), point - first  # words that the run reaches back
    while (low < high).any():
        middle = (low + high + 1) // 2
        reaches = common(point - middle, point - middle + period) >= middle
        low, high = np.where(reaches, middle, low), np.where(reaches, high, middle - 1)
    start = point - low
    whole = stop - start >= match
    runs = np.stack([start + back, stop + period + back, period], axis=1)[whole]
    # A stretch found with several periods has the smallest.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """Every document's runs, and its text with each run cut down to its first period.

    Words are separated by spaces and the control characters 9 to 13. A run has at least
    ``least`` words and ``times`` periods. ``text`` becomes the words left, joined by single
    spaces; a word is cut if any run has it after its first period. The new column ``runs``
    is an array of start (the first word's number, from 0), length and period, by start, then
    period. Null texts and texts without words have no runs and become empty. All other
    columns and repeated rows are kept, but a column named ``runs`` is replaced. An empty
    table gives no rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("runs")

    def found(batches):
        for batch, data, offsets in text_slices(batches):
            start, end, doc = words(data, offsets)
            counts = np.bincount(doc, minlength=len(batch))
            ends = np.cumsum(counts + 1) - 1
            codes = np.empty(len(start) + len(batch), np.int64)
            inside = np.ones(len(codes), bool)
            inside[ends] = False
            codes[inside] = np.unique(Hasher(data)(start, end), return_inverse=True)[1]
            codes[ends] = len(start) + np.arange(len(batch))
            runs = find_runs(codes, ends, least, times)
            owner = np.searchsorted(ends, runs[:, 0])
            own = runs[:, 0] - (ends - counts)[owner]
            rows = pa.StructArray.from_arrays(
                [pa.array(own), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
            firsts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(batch)))]).astype(np.int32)
            # Words from a run's second period on are cut; +1 and -1 add up to the number of runs that cut a word.
            cut = np.zeros(len(codes) + 1, np.int64)
            np.add.at(cut, runs[:, 0] + runs[:, 2], 1)
            np.add.at(cut, runs[:, 1], -1)
            cut = np.cumsum(cut)[:-1][inside] > 0
            text = _joined(data, start[~cut], end[~cut], doc[~cut], len(batch))
            kept = [text if name == "text" else column for name, column in zip(batch.schema.names, batch.columns, strict=True)]
            yield pa.RecordBatch.from_arrays([*kept, pa.ListArray.from_arrays(pa.array(firsts), rows)], [*batch.schema.names, "runs"])

    schema = docs.selectExpr("*", "array(struct(0L AS start, 0L AS length, 0L AS period)) AS runs").schema
    return docs.mapInArrow(found, schema)


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, doc: np.ndarray, count: int) -> pa.Array:
    """Each document's words from ``start`` to ``end``, joined by single spaces."""
    last = np.ones(len(doc), bool)
    last[:-1] = doc[1:] != doc[:-1]
    sizes = end - start + ~last  # with the space after each word but the last
    taken = np.zeros(len(data) + 1, np.int8)
    taken[start] += 1
    taken[end] -= 1
    out = np.full(int(sizes.sum()), ord(" "), np.uint8)
    blank = (np.cumsum(sizes) - 1)[~last]
    filled = np.ones(len(out), bool)
    filled[blank] = False
    out[filled] = data[np.cumsum(taken, dtype=np.int8)[:-1] > 0]
    ends = np.concatenate([[0], np.cumsum(np.bincount(doc, sizes, count))]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(count, pa.py_buffer(ends), pa.py_buffer(out)).cast(pa.string())
