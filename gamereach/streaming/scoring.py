"""Streaming inference for scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gamereach.model.popularity import PopularityModel
from gamereach.streaming.runner import StreamJob, start


def score_requests(
    requests: DataFrame, model_folder: str, output: str, every: str | None = None
) -> StreamJob:
    """Append predictions to ``<output>/predictions``, deduplicated by ``request_id``.

    The model is loaded once, when the stream starts.
    """
    spark = requests.sparkSession
    path = f"{output}/predictions"
    model = PopularityModel.load(spark, model_folder)
    # Deduplicate after scoring to shuffle narrow rows instead of full payloads.
    predictions = model.score_payloads(
        requests, ["request_id", "app_id", "requested_at"]
    )
    deduped = predictions.dropDuplicates(["request_id"])
    query = start(
        spark, deduped.writeStream.format("parquet").option("path", path), output, every
    )
    return StreamJob(query, lambda: spark.read.schema(deduped.schema).parquet(path))
