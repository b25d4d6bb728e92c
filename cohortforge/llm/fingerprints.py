"""Order-independent document fingerprints: sums of wide hashed vectors modulo powers of two.

A text's fingerprint is the sum of one vector per paragraph (line). Adding a
paragraph adds its vector and deleting one subtracts it, whatever their order, so
fingerprints are updated without reading the rest of the text. The vector has

- eight sums of paragraph hashes, modulo 2**32, for equality, and
- the number of the paragraph's clauses and 60 counters, three to a number of 20 bits
  each, of how many clauses have each bit of their hash set, modulo 2**60 as a whole.
  With signs in place of bits the counters are random projections of the clause counts:
  the squared distance of two fingerprints estimates how many clauses differ, which
  gives their likeness.

Everything here is built from DataFrame functions and SQL expressions.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Marks that end a clause in any script; those that stand inside words and numbers are left out.
CLAUSE_END = r"""[\p{Po}|&&[^'"#%&*/@\\]]+\s*"""
# Between words, and after every letter of scripts that write words without spaces.
WORD_END = r"\s+|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
LONG = 100  # characters of a clause that is split further
SUMS = 8
BITS, FIELDS, COUNTERS = 20, 3, 20
FIELD_ONES = sum(1 << BITS * i for i in range(FIELDS))
COUNT_MASK = 2 ** (BITS * FIELDS) - 1


def clauses(line: str) -> Column:
    """The clauses of a line, long ones split after each word whose hash is a multiple of 8.

    Such cuts depend on the words alone, so they stay in place when other parts of the text change.
    """
    def split(clause: Column) -> Column:
        marked = F.transform(F.split(clause, WORD_END), lambda w: F.when(F.pmod(F.xxhash64(w), F.lit(8)) == 0, F.concat(w, F.lit("\n"))).otherwise(w))
        return F.when(F.length(clause) > LONG, F.split(F.array_join(marked, " "), "\n ?")).otherwise(F.array(clause))

    return F.flatten(F.transform(F.split(line, CLAUSE_END, -1), split))


def fingerprints(rows: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and the array<bigint> ``fingerprint`` of every row's text; a null text counts as empty.

    Rows with equal keys are fingerprinted together, as one collection of paragraphs.
    Equality holds for texts of any length; likeness counts clauses in 20 bits and means
    nothing above about a million of them.
    """
    lines = rows.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), "\n", -1)).alias("line"))
    parts = lines.select(*keys, "line", F.posexplode(clauses("line")).alias("at", "clause"))
    hashed = parts.select(
        *keys, *[F.expr(f"if(at = 0, xxhash64(line, {i}), 0L)").alias(f"line{i}") for i in range(SUMS // 2)],
        F.expr("if(clause = '', 0L, xxhash64(clause, 7))").alias("clause"),
        F.expr("if(clause = '', 0L, 1L)").alias("filled"))
    sums = [f"coalesce(try_sum({half}), 0L) & {2**32 - 1}L" for i in range(SUMS // 2)
            for half in (f"line{i} & {2**32 - 1}L", f"shiftrightunsigned(line{i}, 32)")]
    counts = [f"coalesce(try_sum(shiftrightunsigned(clause, {i}) & {FIELD_ONES}L), 0L) & {COUNT_MASK}L"
              for i in range(COUNTERS)]
    parts = [F.expr(x).alias(f"part{i}") for i, x in enumerate([*sums, "sum(filled)", *counts])]
    return hashed.groupBy(*keys).agg(*parts).select(
        *keys, F.array(*[f"part{i}" for i in range(len(parts))]).alias("fingerprint"))


def combined(a: str, b: str, sign: str = "+") -> Column:
    """The fingerprint after adding (``+``) or deleting (``-``) the paragraphs behind ``b``."""
    return F.expr(f"transform(zip_with({a}, {b}, (x, y) -> x {sign} y), (x, i) -> "
                  f"CASE WHEN i < {SUMS} THEN x & {2**32 - 1}L WHEN i = {SUMS} THEN x ELSE x & {COUNT_MASK}L END)")


def likeness(a: str, b: str) -> Column:
    """The likeness, 0 to 1, of two fingerprints: 1 less the estimated share of clauses that differ."""
    def field(x: str, i: int) -> str:
        return f"(shiftrightunsigned({x}, {BITS * i}) & {2**BITS - 1}L)"

    def counters(x: str) -> str:
        return f"slice({x}, {SUMS + 2}, {COUNTERS})"

    def total(x: str) -> str:
        terms = " + ".join(f"power(2L * {field('c', i)} - {x}[{SUMS}], 2)" for i in range(FIELDS))
        return f"aggregate({counters(x)}, 0D, (t, c) -> t + {terms})"

    terms = " + ".join(f"power(2L * ({field('x', i)} - {field('y', i)}) - ({a}[{SUMS}] - {b}[{SUMS}]), 2)"
                       for i in range(FIELDS))
    apart = f"aggregate(zip_with({counters(a)}, {counters(b)}, (x, y) -> {terms}), 0D, (t, d) -> t + d)"
    return F.expr(f"CASE WHEN {a} = {b} THEN 1D ELSE greatest(0D, least(1D, "
                  f"coalesce(1D - {apart} / nullif({total(a)} + {total(b)}, 0D), 0D))) END")


def as_text(fingerprint: str) -> Column:
    """A fingerprint as text: 16 lower-case hex digits for each number."""
    return F.expr(f"lower(array_join(transform({fingerprint}, x -> lpad(hex(x), 16, '0')), ''))")


def with_next(docs: DataFrame, carried: list[str], partitions: int) -> DataFrame:
    """Rows with a ``cell`` and ``guest`` flag, so that each row's successor lies in its own cell.

    Successors follow descending ``doc_id`` and go round from the last row to the
    first. Cells are ranges of ids of about equal row counts; the first row of each
    cell is also placed, as a guest, in the cell that precedes it. No task sees
    more than a cell, however many rows there are.
    """
    key = F.coalesce("doc_id", F.lit(-(2**63))).cast("double")
    ids = docs.select(key.alias("at"))
    steps = [i / partitions for i in range(partitions)]
    bounds = ids.agg(F.percentile_approx("at", steps, 100 * partitions).alias("b")).first()["b"] or []
    bounds = sorted(set(bounds))[1:]
    split = [float("-inf"), *bounds, float("inf")]
    placed = docs.select(*carried, key.alias("at"))
    if bounds:
        cells = Bucketizer(splits=split, inputCol="at", outputCol="cell")
        placed, ids = cells.transform(placed), cells.transform(ids)
    else:
        placed, ids = placed.withColumn("cell", F.lit(0.0)), ids.withColumn("cell", F.lit(0.0))
    heads = [r["head"] for r in ids.groupBy("cell").agg(F.max("at").alias("head")).collect()]
    spark = docs.sparkSession
    heads = spark.createDataFrame([(h,) for h in heads], "at double").withColumn("leads", F.lit(True))
    own = F.struct(F.col("cell").cast("int").alias("cell"), F.lit(False).alias("guest"))
    lent = F.struct(F.pmod(F.col("cell").cast("int") + 1, F.lit(len(split) - 1)).alias("cell"),
                    F.lit(True).alias("guest"))
    return (placed.join(F.broadcast(heads), "at", "left")
            .withColumn("place", F.explode(F.when(F.col("leads"), F.array(own, lent)).otherwise(F.array(own))))
            .select(*carried, "place.cell", "place.guest"))


def edit_resistance(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its half-replaced edit, and compare them with the next text.

    The edit replaces the last floor(n/2) code points by the first as many of the
    next document. Null texts count as empty; of repeated ids the text decides the
    order. An empty table gives no rows; other columns are ignored. Ranges of ids
    are split by rows, about four to a shuffle partition.
    """
    partitions = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
                     ["doc_id", "text"], partitions)
    order = Window.partitionBy("cell").orderBy(
        "guest", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"), "text")
    edited = (rows.withColumn("next_text", F.lead("text").over(order))
              .withColumn("n_chars", F.length("text").cast("long"))
              .withColumn("edited", F.expr("concat(substring(text, 1, int(n_chars - n_chars div 2)), "
                                           "substring(next_text, 1, int(n_chars div 2)))"))
              .withColumn("rank", F.row_number().over(order)))
    keys = ["cell", "rank", "version", "guest", "doc_id", "n_chars", "edited_sha256"]
    versions = edited.select(
        "cell", "rank", "guest", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.expr("if(guest, array(text), array(text, edited))")).alias("version", "text"))
    following = Window.partitionBy("cell").orderBy("rank", "version")
    return (fingerprints(versions, keys, "text")
            .withColumn("changed", F.lead("fingerprint", 1).over(following))
            .withColumn("next", F.lead("fingerprint", 2).over(following))
            .where("NOT guest AND version = 0")
            .select("doc_id", "n_chars", "edited_sha256", as_text("fingerprint").alias("fingerprint"),
                    as_text("changed").alias("edited_fingerprint"),
                    likeness("fingerprint", "changed").alias("near_edited"),
                    likeness("fingerprint", "next").alias("near_next")))
