"""The corpus operators on small tables built here, against brute force, round trips and held-out rows.

All texts are made up for the tests.
"""

import hashlib
import importlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
common, fingerprints, language, mixing, near, packing, quality, repeats, sharding, toxicity, vectors = (
    importlib.import_module(f"cohortforge.llm.{m}") for m in (
        "common", "fingerprints", "language", "mixing", "near_duplicates", "packing", "quality", "repeats",
        "sharding", "toxicity", "vectors"))
VOWELS = {"en": "ea", "fr": "éou"}


def sentence(rng: random.Random, lang: str, count: int) -> str:
    return " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice(VOWELS[lang]) for _ in range(rng.randint(1, 3)))
                    for _ in range(count))


def rows() -> list[tuple]:
    rng = random.Random(3)
    out = []
    for i in range(80):
        lang = ("en", "fr")[i % 2]
        text = sentence(rng, lang, 60 + i)
        out.append((i, text, lang, f"s{i % 4}", len(text)))
    shared = sentence(rng, "en", 70)
    out += [(100 + i, f"{sentence(rng, 'en', 30)}\n{shared}\n{sentence(rng, 'en', 20)}", "en", "s0", 9) for i in range(4)]
    copy = out[7][1]
    out += [(200, copy, "fr", "s1", 1), (201, copy + " fin", "fr", None, 1), (202, None, None, None, None),
            (203, "", "en", "s1", 0), (204, "12 !? 34", "en", "s1", 8), (205, "😀é", "fr", "s1", 2),
            (206, "word " * 30000, "en", "s2", 150000), (0, out[0][1], "en", "s0", 5)]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).withColumn("cell", F.lit("a clashing column")).withColumn("root", F.lit(1))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_follow_paragraphs_in_any_order(spark):
    table = spark.createDataFrame([(1, "a b\nc, d\ne"), (2, "e\na b\nc, d"), (3, "a b\ne"), (4, "c, d"), (5, "x\ny")],
                                  "doc_id long, text string")
    found = {r["doc_id"]: r for r in fingerprints.fingerprints(table, ["doc_id"], "text").collect()}
    assert found[1]["fingerprint"] == found[2]["fingerprint"] != found[5]["fingerprint"]
    pair = spark.createDataFrame([(found[3]["fingerprint"], found[4]["fingerprint"], found[1]["fingerprint"])],
                                 "a array<long>, b array<long>, c array<long>")
    added, removed = pair.select(fingerprints.combined("a", "b"), fingerprints.combined("c", "b", "-")).first()
    assert added == found[1]["fingerprint"] and removed == found[3]["fingerprint"]


def test_edits_take_the_next_document(docs, empty):
    got = {(r["doc_id"], r["n_chars"]): r["edited_sha256"] for r in fingerprints.edit_resistance(docs).collect()}
    own = {r[0]: r[1] or "" for r in rows()}
    order = sorted(own, reverse=True)
    for at, doc in enumerate(order[:-1]):
        text, after = own[doc], own[order[at + 1]]
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert got[doc, len(text)] == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.edit_resistance(empty).count() == 0


def test_half_edits_show_in_texts_without_ascii_marks(spark):
    rng = random.Random(9)
    made = [(i, sentence(rng, "en", 1500)) for i in range(6)]
    made += [(i, "。".join("".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(12)) for _ in range(200))) for i in range(6, 12)]
    made += [(i, "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(2000))) for i in range(12, 18)]
    found = fingerprints.edit_resistance(spark.createDataFrame(made, "doc_id long, text string"))
    kinds = found.groupBy(F.floor(F.col("doc_id") / 6)).agg(F.avg("near_edited").alias("edited"), F.avg("near_next").alias("next"))
    for row in kinds.collect():  # one estimate is off by about 0.12, the mean of six by 0.05
        assert abs(row["edited"] - 0.5) < 0.15 and row["next"] < 0.2, row


def test_repeats_match_brute_force(docs, empty):
    texts = [(r[0], (r[1] or "").encode()) for r in rows()]
    seen: dict[bytes, int] = {}
    for _, text in texts:
        for i in range(len(text) - 199):
            seen[text[i:i + 200]] = seen.get(text[i:i + 200], 0) + 1
    want = []
    for doc, text in texts:
        covered = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                covered[i:i + 200] = b"\1" * 200
        want.append((doc, bytes(b for b, c in zip(text, covered, strict=True) if not c)))
    for limit in (2, 1000):
        got = repeats.remove_repeats(docs, shard_blocks=limit).collect()
        assert sorted((r["doc_id"], bytes(r["kept_bytes"])) for r in got) == sorted(want)
    shared_ids = docs.withColumn("doc_id", F.col("doc_id") % 5).withColumn("text_hash", F.lit(1))
    assert sorted(bytes(r["kept_bytes"]) for r in repeats.remove_repeats(shared_ids).collect()) == sorted(kept for _, kept in want)
    assert repeats.remove_repeats(empty).count() == 0


def test_near_duplicate_groups_match_brute_force(docs, empty):
    def shingles(text: str) -> set:
        words = (text or "").split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}

    sets = [(r[0], shingles(r[1])) for r in rows()]
    want = {doc: min(other for other, held in sets if doc == other or own and 5 * len(own & held) >= 4 * len(own | held))
            for doc, own in sets}
    got = near.near_duplicates(docs).collect()
    assert len(got) == len(sets)
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert near.near_duplicates(empty).count() == 0


def test_pairs_alike_by_half_are_found(spark):
    made = []
    for i in range(60):
        both, one, other = (" ".join(f"{kind}{i}x{j}" for j in range(n)) for kind, n in (("b", 200), ("l", 100), ("r", 100)))
        made += [(2 * i, f"{both} {one}"), (2 * i + 1, f"{both} {other}")]
    got = near.near_duplicates(spark.createDataFrame(made, "doc_id long, text string"), width=1, percent=50).collect()
    assert all(r["component_id"] == r["doc_id"] // 2 * 2 for r in got)
    assert near.banding(80) == (32, 5, 40)
    with pytest.raises(ValueError):
        near.banding(5)


def test_a_repeated_row_leaves_one_whole_copy(spark):
    pipeline = importlib.import_module("corpus_pipeline")
    rng = random.Random(8)
    long, other, third = (sentence(rng, "en", 90) for _ in range(3))
    made = [(1, long), (1, long), (2, other), (3, other), (3, third), (3, third + " end")]
    table = spark.createDataFrame([(i, text, "en", "s0", len(text)) for i, text in made], SCHEMA)
    kept = common.Scratch(spark, "kept").save(pipeline.keep_one_of_each_group(spark, table, ""), "kept")
    left = {(r["doc_id"], r["text"]) for r in pipeline.cut_repeats(spark, kept, "").collect()}
    assert kept.count() == 3 and {(1, long), (2, other)} < left
    assert {text for i, text in left if i == 3} <= {third, third + " end"}


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r["root"] for r in near.connected(chain, common.Scratch(spark, "chain"), "chain").collect()} == {0}


def test_languages_of_held_out_texts(docs, empty):
    model = language.fit_languages(docs, F.col("doc_id") % 3 != 0)
    got = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    held = [r for r in rows() if r[0] % 3 == 0 and r[0] < 80]
    assert sum(got[r[0]]["lang_pred"] == r[2] for r in held) >= 0.95 * len(held)
    assert {got[i]["lang_pred"] for i in (202, 203, 204)} == {"und"} and not got[204]["lang_accepted"]
    assert got[205]["lang_pred"] != "und"
    assert language.identify_languages(docs, language.fit_languages(empty, F.lit(True))).where("lang_accepted").count() == 0


def test_quality_and_toxicity_of_held_out_texts(spark, empty):
    rng = random.Random(5)
    made, labels = [], []
    for i in range(600):
        bad, toxic = i % 4 == 0, i % 3 == 0
        words = sentence(rng, "en", 40).split()
        if bad:
            words = [w.upper() + "!!" for w in words]
        if toxic:
            words[7] = "zuzuk"
        made.append((i, " ".join(words), "en", "s", 0))
        labels.append((i, int(not bad), int(toxic)))
    table = spark.createDataFrame([*made, (900, None, None, None, None)], SCHEMA)
    known = spark.createDataFrame([r for r in labels if r[0] < 400], "doc_id long, quality int, toxic int")
    model = quality.fit_quality(table, known.selectExpr("doc_id", "quality AS label"), ("n_chars",))
    score = {r["doc_id"]: r["score"] for r in quality.score_quality(table, model).collect()}
    assert all(0 <= s <= 1 for s in score.values()) and len(score) == 601
    assert sum((score[i] >= 0.5) == bool(q) for i, q, _ in labels[400:]) >= 190
    weights = toxicity.fit_toxicity(table, known.where("toxic = 1"), known.where("doc_id % 2 = 0"), 1 / 3)
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, weights).collect()}
    assert sum((score[i] >= 0.5) == bool(t) for i, _, t in labels[400:]) >= 190
    assert quality.score_quality(empty, model).count() == toxicity.score_toxicity(empty, weights).count() == 0


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "z", 100)], "top string, leaf string, tokens long")
    got = mixing.leaf_budgets(leaves, ["top", "leaf"], {"top": {"a": 1, "b": 1}, "leaf": {"x": 1, "y": 1, "z": 1}},
                              F.lit(120), 1, 1.0)
    assert {r["leaf"]: round(r["budget"], 6) for r in got.collect()} == {"x": 10, "y": 50, "z": 60}


def test_mix_reaches_its_shares(docs, empty):
    tokens = F.coalesce(F.length("text"), F.lit(0))
    small = docs.where("doc_id < 80")
    got = mixing.mix_sources(small, {"source": F.col("source")}, tokens, {"source": {"s0": 3, "s1": 1, "s2": 1, "s3": 1}})
    assert got.columns == [*docs.columns, "epoch"]
    share = {r["source"]: r["n"] for r in got.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    total = small.agg(F.sum(F.length("text"))).first()[0]
    assert abs(share["s0"] / total - 0.5) < 0.03 and abs(share["s1"] / total - 1 / 6) < 0.03
    assert mixing.mix_sources(empty, {"source": F.col("source")}, tokens).count() == 0


def test_packing_is_a_round_trip(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = tokenizers.Tokenizer.from_file(path)
    marked = docs.where("doc_id = 3").withColumn("doc_id", F.lit(300).cast("long")).withColumn("text", F.lit("one <|endoftext|> two<|endoftext|>"))
    pieces = packing.pack_documents(docs.where("doc_id > 0").unionByName(marked), path, 256).orderBy("sequence_id", "offset").collect()
    found, filled = {}, {}
    for p in pieces:
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        assert p["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in p["ids"]))
        filled[p["sequence_id"]] = p["offset"] + p["length"]
        found.setdefault(p["doc_id"], []).append((p["start"], p["ids"]))
    assert all(n <= 256 and n & (n - 1) == 0 for n in filled.values())
    for row in [*rows()[1:-1], (300, "one <|endoftext|> two<|endoftext|>")]:
        ids = [i for _, part in sorted(found[row[0]]) for i in part]
        assert ids == [*encoder.encode(row[1] or "", add_special_tokens=False).ids, 1]
    assert packing.pack_documents(empty, path).count() == 0


def test_shards_are_even_and_keep_copies_together(docs, empty):
    got = sharding.shard_by_bytes(docs.where("doc_id != 206"), 5).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() < 1.15 * sizes.mean()
    assert got.groupby("text_crc32")["shard"].nunique().max() == 1
    for _, group in got.groupby("shard"):
        assert sorted(group["slot"]) == list(range(len(group)))
    assert sharding.shard_by_bytes(empty).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = random.Random(2)
    table = [(i, [rng.randint(-9, 9) for _ in range(6)]) for i in range(300)]
    table += [(i + 1000, table[3][1]) for i in range(50)] + [(2000, None), (2001, [1, None, 2, 3, 4, 5])]
    frame = spark.createDataFrame(table, "vec_id long, vector array<int>")
    known = [(i, v) for i, v in table if v and None not in v]
    want = []
    for i, v in known:
        if i % 10 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j) for j, w in known if j != i)[:5]
            want += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    got = vectors.top_k(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert vectors.top_k(frame.limit(0), F.lit(True)).count() == 0


def test_top_k_leaves_out_blocks_of_far_clusters(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(0, 1000, (8, 16))
    plain = np.concatenate([np.round(m / np.linalg.norm(m) * 4000 + rng.normal(0, 20, (200, 16))) for m in middles]).astype(int)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(plain)], "vec_id long, vector array<long>")
    index, blocks, queries = vectors.build_index(frame, F.col("vec_id") % 20 == 0, 16, 800, block_rows=50)
    asked = vectors.blocks_to_search(index, blocks, queries, 5).count()
    assert 80 <= asked < 0.4 * 80 * blocks.count()
    found = vectors.top_k(frame, F.col("vec_id") % 20 == 0, sample_rows=800).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    for q in range(0, len(plain), 20):
        best = sorted((-int(plain[q] @ plain[i]), i) for i in range(len(plain)) if i != q)[:5]
        assert [got[q, r + 1] for r in range(5)] == [(i, -s) for s, i in best]


def test_top_k_of_huge_components_and_unequal_widths(spark):
    own = {0: [3, 1], 1: [256 * 10**8, -2], 2: [5], 3: [-7, 9, 1], 4: [0, 0, 4]}
    frame = spark.createDataFrame(list(own.items()), "vec_id long, vector array<long>")
    got = [tuple(r) for r in vectors.top_k(frame, F.col("vec_id") != 1, k=2).orderBy("query_id", "rank").collect()]
    want = []
    for q in (0, 2, 3, 4):
        best = sorted((-sum(a * b for a, b in zip(own[q], v, strict=False)), i) for i, v in own.items() if i != q)[:2]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert got == want
