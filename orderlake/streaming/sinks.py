"""Restart-safe sinks for Structured Streaming queries.

Every micro-batch is written to its own folder ``<sink>/batch_id=<n>`` with
overwrite semantics. Spark's checkpoint decides which batch ids are committed;
a batch replayed after a failure rewrites exactly its own folder, so output is
neither lost nor doubled. Jobs that aggregate write the partial figures of each
micro-batch; :func:`read_sums` adds them up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def write_batch(df: DataFrame, batch_id: int, sink: str) -> None:
    """Write one micro-batch to its own folder, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")


def start(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
    name: str | None = None,
    handler: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start ``stream`` into a batch-folder sink. ``transform`` may reshape each batch
    (it receives the batch DataFrame and its id); ``handler`` replaces the default
    per-batch write altogether. With ``available_now`` the query processes what has
    arrived and stops; otherwise it runs until stopped."""

    def each(batch: DataFrame, batch_id: int) -> None:
        if handler is not None:
            handler(batch, batch_id)
            return
        out = transform(batch, batch_id) if transform else batch
        write_batch(out, batch_id, sink)

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(each)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, sink: str, schema: str | None = None) -> DataFrame:
    """Everything committed to a batch-folder sink, with its ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(sink)


def read_earlier(spark: SparkSession, sink: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """What the batches before ``batch_id`` wrote to a batch-folder sink; empty before the first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sink)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    stored = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(stored).parquet(sink).filter(F.col("batch_id") < batch_id).drop("batch_id")


def read_sums(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """One row for each key, with all other columns of the micro-batches' rows added up."""
    rows = read_batches(spark, sink).drop("batch_id")
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])
