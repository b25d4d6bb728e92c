"""Token files against the tokenizers library: whole tables, single documents and odd rows. All texts are made up."""

import importlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

packing, token_files = (importlib.import_module(f"cohortforge.llm.{m}") for m in ("packing", "token_files"))
ROWS = [(None, "no key"), (5, None), (5, "same"), (5, "same"), (5, ""), (-7, "one # two # three"), (40, " " * 2_000_000 + "x"),
        (41, "<|endoftext|> é 😀"), *((100 + i, f"text number {i} " * (i % 7)) for i in range(300))]


@pytest.fixture(scope="module")
def encode():
    whole = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: whole.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "ids")
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("key", F.lit("a clashing column"))
    token_files.write_tokens(docs, path, shard_ids=200)
    return path


def test_files_hold_every_text_in_order(spark, written, encode):
    got = token_files.read_tokens(spark, written).orderBy("start").collect()
    start = 0
    for row in got:
        assert (row["start"], row["n_tokens"]) == (start, len(row["ids"]))
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        start += row["n_tokens"]
    keys = [-1e99 if r["doc_id"] is None else r["doc_id"] for r in got]
    assert keys == sorted(keys)
    want = sorted((str(key), encode(text) + [2]) for key, text in ROWS)
    assert sorted((str(r["doc_id"]), r["ids"]) for r in got) == want


def test_single_documents_are_found_by_key(spark, written, encode):
    reader = token_files.TokenReader(spark, written)
    for key, text in ROWS[5:]:
        assert [i.tolist() for i in reader.get(key)] == [encode(text) + [2]]
    assert sorted(len(i) for i in reader.get(5)) == [1, 1, 2, 2]
    assert reader.get(6) == reader.get(99) == reader.get(10**9) == []


def test_an_empty_table_gives_no_shards(spark, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path)
    assert token_files.read_tokens(spark, path).count() == 0


def test_the_hash_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 1 << 62, 5000).astype(np.uint64)
    built = token_files.PerfectHash.build(keys)
    read = token_files.PerfectHash.from_bytes(built.to_bytes(), len(keys))
    assert sorted(read.slots(keys)) == list(range(len(keys)))
    assert token_files.PerfectHash.build(np.array([3, 3], np.uint64)) is None


def test_packing_takes_very_long_blank_runs(spark, encode):
    text = " " * 2_000_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    pieces = packing.pack_documents(docs).orderBy("start").collect()
    assert [i for p in pieces for i in p["ids"]] == [*encode(text), 1]
