"""Answer matchup forecast requests as they arrive, with Structured Streaming.

An interactive forecast answers one request at a time; here requests land
as files (or any streaming source) and each micro-batch is answered by the same
plan as the batch job: a stream-static left join of the requests to the
small per-pair, per-home and per-away "latest game" tables, then the
rule-based probability of the chosen game. The join is stateless, so no
watermark is needed and state does not grow; the checkpoint location makes
the query resume exactly where it stopped after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boxcast.plans import serving

REQUEST_SCHEMA = "REQUEST_ID long, REQUESTED_AT timestamp_ntz, HOME string, AWAY string"


def forecast_request_stream(requests: DataFrame, win_matchups: DataFrame) -> DataFrame:
    """Streaming forecasts (same columns as the batch forecast) for a streaming request DataFrame."""
    return serving.heuristic_win_forecast(requests, win_matchups)


def start_forecast_stream(
    spark: SparkSession,
    request_folder: str,
    win_matchups: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Read request files landing in ``request_folder`` and append forecasts as Parquet to ``output_path``.

    ``available_now`` answers every request present and stops (for scheduled
    runs); otherwise a micro-batch runs every ``interval``.
    """
    requests = spark.readStream.schema(REQUEST_SCHEMA).parquet(request_folder)
    out = forecast_request_stream(requests, win_matchups)
    writer = out.writeStream.format("parquet").option("path", output_path).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.outputMode("append").start()
