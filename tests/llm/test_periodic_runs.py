"""Periodic runs against a brute-force search. All texts are made up."""

import importlib
import random

import pytest
from pyspark.sql import functions as F

runs = importlib.import_module("cohortforge.llm.periodic_runs")


def brute(words: list[str], least: int, times: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, from comparing all pairs of places."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, times * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def texts() -> list[tuple]:
    rng = random.Random(4)
    out = [(0, None), (1, ""), (2, " \t\n"), (3, "é " * 23), (4, "é " * 24), (4, "é " * 24), (5, "a b\x0bc\xa0d " * 4000)]
    for i in range(200):
        words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.choice([5, 60, 250]))]
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randrange(len(words)), rng.randint(1, 20)
            for j in range(at + period, min(len(words), at + rng.randint(20, 120))):
                words[j] = words[j - period]
        out.append((10 + i, rng.choice([" ", "\r\n", "  "]).join(words)))
    return out


@pytest.mark.parametrize(("least", "times"), [(24, 3), (6, 2)])
def test_runs_match_brute_force(spark, least, times):
    docs = spark.createDataFrame(texts(), "doc_id long, text string").withColumn("runs", F.lit("a clashing column"))
    got = runs.collapse_runs(docs, least, times).collect()
    want = []
    for doc_id, text in texts():
        words = [w.decode() for w in (text or "").encode().split()]
        found = brute(words, least, times) if len(words) < 1000 else [(0, len(words), 3)]
        cut = {i for start, length, period in found for i in range(start + period, start + length)}
        want.append((doc_id, found, " ".join(w for i, w in enumerate(words) if i not in cut)))
    assert sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["text"]) for r in got) == sorted(want)


def test_an_empty_table_has_no_runs(spark):
    assert runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
