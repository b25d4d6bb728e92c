"""The corpus jobs on tables written here: folds, odd vectors, shingles and sizes. All texts are made up for the tests."""

import importlib
import itertools
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

jobs, quality, sharding = (importlib.import_module(f"cohortforge.llm.{m}") for m in ("jobs", "quality", "sharding"))
pipeline = importlib.import_module("corpus_pipeline")
LETTERS = {"en": "ea", "fr": "éou"}


def text_of(rng: random.Random, lang: str, good: bool) -> str:
    words = ["".join(rng.choice("bcdfglmn") + rng.choice(LETTERS[lang]) for _ in range(2)) for _ in range(50)]
    return " ".join(words if good else [w.upper() + "!!" if i % 3 else "buy now" for i, w in enumerate(words)])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, path = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, text_of(rng, ("en", "fr")[i % 2], i % 3 > 0), ("en", "fr")[i % 2], f"src{i % 3}") for i in range(240)]
    docs += [(300, None, None, None), (301, "", "en", "src0"), (302, "Solo", "en", "src0"), (303, "solo", "en", "src0"), (304, "12 34", "fr", "src1"),
             (305, docs[9][1].upper() + "\x0bmore", "fr", "src1"), (306, docs[9][1].replace(" ", "\t\n"), "fr", None)]
    spark.createDataFrame([(*d, len(d[1] or "")) for d in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), int(i % 3 == 0)) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def in_fold(doc: int, parts: int) -> int:
    return zlib.crc32(str(doc).encode()) % parts


def flipped(spark, folder: str, path: str, test, **columns) -> str:
    """A copy of the folder whose labels are turned round where ``test`` holds."""
    for table in ("documents", "labels"):
        rows = spark.read.parquet(f"{folder}/{table}.parquet")
        rows.withColumns({c: F.when(test, F.expr(new)).otherwise(F.col(c)) for c, new in columns.items() if c in rows.columns}).write.parquet(f"{path}/{table}.parquet")
    return path


@pytest.mark.parametrize("job, parts, held, changed", [
    ("quality_scores", 3, 1, {"quality": "1 - quality"}), ("toxicity_scores", 5, 0, {"toxic": "1 - toxic"}),
    ("document_languages", 5, 0, {"lang": "'xx'"})])
def test_held_out_labels_are_never_learned(spark, folder, tmp_path, job, parts, held, changed):
    got = {r["doc_id"]: r for r in getattr(jobs, job)(spark, folder).collect()}
    assert len(got) == 247 and all(r["held_out"] == (in_fold(i, parts) == held) for i, r in got.items())
    assert all(0 <= r["score"] <= 1 for r in got.values())
    other = flipped(spark, folder, str(tmp_path), jobs.fold(parts) == held, **changed)
    for r in getattr(jobs, job)(spark, other).collect():
        assert r["score"] == pytest.approx(got[r["doc_id"]]["score"], abs=1e-6)
    wanted = {"quality_scores": lambda i: int(i % 3 > 0), "toxicity_scores": lambda i: int(i % 3 == 0), "document_languages": lambda i: ("en", "fr")[i % 2]}[job]
    tested = [r for i, r in got.items() if i < 240 and r["held_out"]]
    assert sum(r["lang_pred" if job == "document_languages" else "predicted"] == wanted(r["doc_id"]) for r in tested) > 0.9 * len(tested)


def test_two_word_shingles_link_documents(spark, folder):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}

    def shingles(text: str) -> set:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).translate({i: " " for i in range(9, 14)}).split(" ")
        words = [w for w in words if w]
        return {tuple(words[i:i + 2]) for i in range(len(words) - 1)} or {tuple(words)} - {()}

    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}
    for _ in range(4):  # links are few, so paths are short
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = jobs.near_duplicate_groups(spark, folder).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert root[303] == 302 and root[306] == 9


def test_vectors_are_taken_in_steps_and_odd_ones_left_out(spark, tmp_path):
    rng = random.Random(4)
    table = [(i, [rng.uniform(-1, 1) for _ in range(5)]) for i in range(120)]
    odd = [(150, None), (200, [1.0, None, 0.0, 0.0, 0.0]), (201, [math.nan] * 5), (250, [math.inf, 0.0, 0.0, 0.0, 0.0])]
    spark.createDataFrame(table + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in table}
    want = []
    for q in (0, 50, 100):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert [tuple(r) for r in jobs.nearest_vectors(spark, str(tmp_path)).orderBy("query_id", "rank").collect()] == want


def test_the_largest_shard_is_as_small_as_any_cuts_allow():
    rng = np.random.default_rng(1)
    for shards in (1, 2, 3, 5):
        for _ in range(20):
            sizes = rng.integers(1, 50, 10)
            got = sharding.minimax_cuts(sizes, shards)
            assert (np.diff(got) >= 0).all() and got.max() < shards
            best = min(max(part.sum() for part in np.split(sizes, cuts)) for cuts in itertools.combinations(range(1, 10), shards - 1))
            assert np.bincount(got, sizes).max() == best


def test_linear_time_scores_equal_a_loop_over_pairs():
    rng, words = np.random.default_rng(2), 1 << quality.WORD_BITS
    weight, factors, dense = rng.normal(size=words + 3), rng.normal(size=(words + 3, 4)), rng.normal(size=(2, 3))
    doc, word = np.array([0, 0, 0, 1]), np.array([5, 70, 900, 5])
    got = quality._forward(0.3, weight, factors, doc, word, dense)[0]
    for d in range(2):
        own = word[doc == d]
        parts = [(w, 1 / math.sqrt(len(own))) for w in own] + [(words + i, x) for i, x in enumerate(dense[d])]
        pairs = sum(x * y * (factors[a] @ factors[b]) for (a, x), (b, y) in itertools.combinations(parts, 2))
        assert got[d] == pytest.approx(0.3 + sum(x * weight[a] for a, x in parts) + pairs)


def test_language_and_mix_stages_keep_the_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = pipeline.keep_known_languages(spark, docs, folder)
    assert known.columns == docs.columns
    assert {r["doc_id"] for r in known.collect()} >= set(range(240)) and known.where("doc_id IN (300, 301, 304)").count() == 0
    mixed = pipeline.mix(spark, docs.where("doc_id < 240"), folder)
    tokens, whole = (df.agg(F.sum(F.size(F.split("text", " ")))).first()[0] for df in (mixed, docs.where("doc_id < 240")))
    assert mixed.columns == docs.columns and abs(tokens / whole - 1) < 0.05
