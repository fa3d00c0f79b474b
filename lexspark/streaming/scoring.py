"""Score word requests continuously as files of requests arrive.

``readStream`` over Parquet files (in arrival order) -> ``foreachBatch`` running
the batch scorer of :mod:`lexspark.plans.service` with one model, loaded before
the stream starts and shared by every micro-batch.

Every request is written once:

* progress lives in the checkpoint, so a restarted query resumes where it stopped;
* the sink is partitioned by the UTC day on which a request landed. A redelivery
  repeats the whole row, so its copies all fall on one day, and a micro-batch
  scores only requests that its days in the sink do not hold yet. The same check
  makes a replayed micro-batch harmless, also one that had written a part.

The stream keeps no state of its own: what a micro-batch reads depends on its
days, not on how many requests were ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lexspark.operators.model import LinearModel
from lexspark.operators.requests import DAY, dedup_requests, land, not_landed, with_day
from lexspark.plans import service


def scoring_batch(model: LinearModel, styles: list[dict], sink: str):
    """The ``foreachBatch`` function: score the new requests of one micro-batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        requests = with_day(batch, "ingested_at")
        fresh = not_landed(dedup_requests(requests, "request_id", [DAY, "word"]), "request_id", sink)
        # The scorer reads the requests twice (distinct words, then the join
        # back), so they are kept instead of computed twice.
        fresh.persist()
        try:
            land(service.score_requests(model, fresh, styles, unique_keys=True, keep=(DAY,)), sink)
        finally:
            fresh.unpersist()

    return run


def run_scoring_stream(spark: SparkSession, model: LinearModel, styles: list[dict], source: str,
                       schema: StructType, sink: str, checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None, processing_time: str = "10 seconds",
                       path_glob: str | None = None) -> StreamingQuery:
    """Start the scoring stream over the Parquet files in the folder
    ``source`` (only names matching ``path_glob``, when given)."""
    reader = spark.readStream.schema(schema)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = (reader.parquet(source).writeStream.foreachBatch(scoring_batch(model, styles, sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The scored requests of a sink, one row per request."""
    return spark.read.parquet(sink).drop(DAY)
