"""Per-key event summaries kept up to date while event rows arrive as a stream.

The event table is read with ``readStream`` (new files in its folder are new
rows); the cohort is a fixed table joined to the stream as a semi-join, so
only cohort rows reach the aggregate. The aggregate is the same conditional
``min``/``max``/``avg`` as the batch summary, held in Spark's state store
keyed by stay or person. There is no watermark: rows stored late or out of
time order still count, and nothing is dropped by time.

Output is in update mode through ``foreachBatch``: each micro-batch writes
only the keys it changed to ``<sink>/batch_id=<n>``, overwriting that folder,
so a batch replayed after a restart replaces its own output instead of adding
to it. The current summary is the row of each key with the largest batch id.
The checkpoint (offsets and state) lies beside the written batches in one folder
named after the source and the files read from it, not after the application, so a
restart resumes where the stopped run ended and both move together.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import OrderedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets
from ..operators.events import concept_aggregates
from ..session import output_dir
from ..sources.files import file_states, is_complete, is_file
from ..sources.tables import bind


def stream_path(spark: SparkSession, source: str) -> str:
    """The path to stream from: a folder as is; a single file as a glob matching only it.

    The file stream source treats a plain path as the folder to watch, so a
    one-file table is named by a pattern (``x.parque[t]``) instead.
    """
    if is_file(spark, source):
        return source[:-1] + "[" + source[-1] + "]"
    return source


def start_concept_stream(spark: SparkSession, source: str, table: str, key: str,
                         items: "OrderedDict[str, list[int]]", keys: DataFrame,
                         sink: str, checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None,
                         fmt: str = "parquet"):
    """Start the streaming summary of ``source`` (a file or folder of format ``fmt``) into ``sink``.

    Returns the ``StreamingQuery``; with ``available_now`` it stops by itself
    after processing every file present at start.
    """
    options = {"header": "true", "escape": '"'} if fmt == "csv" else {}
    schema = spark.read.format(fmt).options(**options).load(source).schema
    reader = spark.readStream.format(fmt).options(**options).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    events = bind(reader.load(stream_path(spark, source)), table)
    ids = [i for v in items.values() for i in v]
    rows = (events.where(F.col("itemid").isin(ids) & F.col(key).isNotNull())
            .join(keys.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi"))
    summary = rows.groupBy(key).agg(*concept_aggregates(items))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = (summary.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def latest_summary(spark: SparkSession, sink: str, key: str,
                   items: "OrderedDict[str, list[int]]") -> DataFrame:
    """The newest row per key over all written micro-batches."""
    cols = presets.concept_columns(items)
    written = spark.read.parquet(sink)
    latest = written.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("_s"))
    return latest.select(key, *[F.col(f"_s.{c}").alias(c) for c in cols])


def _stream_tag(spark: SparkSession, name: str, source: str) -> str:
    """The name of the state that has read a part of the present files and nothing else, or a new one."""
    known = output_dir(spark, "streams", "sources", f"{name}-{hashlib.sha1(source.encode()).hexdigest()[:12]}")
    states = file_states(spark, source)
    tag = uuid.uuid4().hex[:12]
    if is_complete(spark, known):
        rows = spark.read.parquet(known).collect()
        if rows and all(states.get(r["file"]) == r["state"] for r in rows):
            tag = rows[0]["tag"]
    rows = [(tag, file, state) for file, state in states.items()]
    spark.createDataFrame(rows, "tag string, file string, state string").coalesce(1).write.mode("overwrite").parquet(known)
    return tag


def run_concept_stream(spark: SparkSession, source: str, table: str, key: str,
                       items: "OrderedDict[str, list[int]]", keys: DataFrame,
                       name: str, max_files_per_trigger: int | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Process every available file of ``source`` and return the current summary.

    New files continue the stream. When a file that it has read was replaced or removed, the
    summary starts afresh.
    """
    tag = f"{name}-{_stream_tag(spark, name, source)}"
    sink = output_dir(spark, "streams", tag, "batches")
    checkpoint = output_dir(spark, "streams", tag, "state")
    query = start_concept_stream(spark, source, table, key, items, keys, sink, checkpoint,
                                 True, max_files_per_trigger, fmt)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return latest_summary(spark, sink, key, items)
