"""Live answers as a stream: the counting answer per area and day, and quarantined rejects.

Two Structured Streaming queries read the stored answers as they land:

* ``latest``: a streaming aggregation per (cbsa_code, date) keeps the answer
  with the latest ``fetched_at`` (ties: larger ``request_id``) and the number
  of answers, in the fault-tolerant state store.  Each micro-batch appends a
  line for every key it changed.  A key's number of answers only grows, so the
  line with the largest one is its newest.  Nothing is rewritten, and a batch
  that runs twice after a failure only repeats equal lines, so a restart
  neither loses nor repeats answers.
* ``rejects``: a stateless filter appends every rejected answer to a Parquet
  file sink, whose commit log makes the output exactly-once.

The table of latest answers has one row per area and day, far smaller than
the observation table, so every streaming result is derived from it and the
fixed base table by the same batch operators as the non-streaming refresh.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..functions import answers as A
from ..operators.common import keep_last
from ..session import shared_folder

ANSWER_FIELDS = ("request_id", "status", "body", "error", "fetched_at")
LATEST_COLUMNS = ("cbsa_code", "date", *ANSWER_FIELDS, "n_answers")


def answer_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The stored answers under ``path`` (a folder or a glob) read as a stream."""
    reader = spark.readStream.schema(S.RESPONSES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_folder(spark: SparkSession, source: str, name: str) -> str:
    """The shared folder holding one stream's checkpoint and output for one source.

    A restarted application finds it again and goes on from there.  A file
    stream never reads a file twice, so a source that is one file counts as a
    new source once that file is replaced.
    """
    # Only the listing is read, not the content.
    files = spark.read.format("binaryFile").load(source).select("path", "modificationTime", "length").limit(2).collect()
    alone = len(files) == 1 and os.path.basename(files[0]["path"]) == os.path.basename(source).replace("[", "").replace("]", "")
    identity = f"{source} {files[0]['modificationTime']} {files[0]['length']}" if alone else source
    tag = hashlib.sha1(identity.encode()).hexdigest()[:16]
    return os.path.join(shared_folder(spark), "streams", f"{name}-{tag}")


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The counting answer of every area and day from the lines in ``table`` (empty if none)."""
    types = {f.name: f.dataType for f in S.RESPONSES.fields} | {"n_answers": T.LongType()}
    schema = T.StructType([T.StructField(c, types[c]) for c in LATEST_COLUMNS])
    try:
        lines = spark.read.schema(schema).parquet(table)
    except AnalysisException:
        lines = spark.createDataFrame([], schema)
    return keep_last(lines, LATEST_COLUMNS[:2], F.col("n_answers"), LATEST_COLUMNS[2:])


def latest_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The counting answer per area and day as a stream, each time it changes."""
    return answer_stream(spark, source, files_per_batch).groupBy("cbsa_code", "date").agg(
        F.max_by(F.struct(*ANSWER_FIELDS), F.struct("fetched_at", "request_id")).alias("__a"),
        F.count(F.lit(1)).alias("n_answers"),
    ).select("cbsa_code", "date", *[F.col(f"__a.{c}").alias(c) for c in ANSWER_FIELDS], "n_answers")


def run_latest_answers(spark: SparkSession, source: str, files_per_batch: int | None = None) -> str:
    """Run the latest-answers stream over everything landed so far; return the folder of its lines.

    The state store keeps one row per area and day.  Rerunning picks up only
    answers that arrived since the last run.
    """
    base = stream_folder(spark, source, "latest_answer_lines")
    table = os.path.join(base, "lines")

    def append(changed: DataFrame, _: int) -> None:
        changed.select(*LATEST_COLUMNS).write.mode("append").parquet(table)

    query = (
        latest_stream(spark, source, files_per_batch).writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", os.path.join(base, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def run_rejects(spark: SparkSession, source: str, files_per_batch: int | None = None) -> str:
    """Append every rejected answer, superseded or not, to a Parquet sink; return its folder."""
    base = stream_folder(spark, source, "rejects")
    out = os.path.join(base, "table")
    stream = answer_stream(spark, source, files_per_batch)
    reason = A.outcome(F.col("status"), F.col("body"), F.col("error"))
    rejected = stream.select("request_id", "cbsa_code", "date", "fetched_at", reason.alias("reason")).where(
        F.col("reason").isin(A.REQUEST_FAILED, A.UNPARSABLE))
    query = (
        rejected.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", os.path.join(base, "checkpoint"))
        .option("path", out)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The committed output of the rejects stream."""
    return spark.read.schema(
        "request_id bigint, cbsa_code int, date date, fetched_at timestamp, reason string").parquet(out)
