"""Monitor the game service's response latency and HTTP status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, DoubleType

from rookery import schemas
from rookery.functions.times import HOUR_MICROS, SECOND_MICROS, micros_between
from rookery.operators.archives import FIRST_ERROR_STATUS, NO_GAMES_STATUS
from rookery.schemas import INT, LONG
from rookery.streaming.base import StreamJob, deduplicate_stream

# Number of salt values for the join key, to limit skew if a client retries one request indefinitely.
# The checkpointed state depends on this value, so it cannot change without resetting the checkpoint.
ATTEMPT_SHARDS = 8


class RequestLatencyStream(StreamJob):
    """Join requests to responses, emitting one row per attempt made within an hour of its request.

    Either row may arrive first; the stream-stream join buffers it until its match arrives.
    """

    name = "request-latency"
    feeds = (schemas.REQUESTS_SCHEMA, schemas.RESPONSES_SCHEMA)

    _MATCHES = schemas.build_schema(
        fetch_id=LONG,
        request_id=LONG,
        http_status=INT,
        answered=BooleanType(),
        latency_seconds=DoubleType(),
    )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._MATCHES).parquet(f"{self.folder}/matches")

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        requests, responses = streams
        salt = F.explode(F.sequence(F.lit(0), F.lit(ATTEMPT_SHARDS - 1)))
        salted_requests = requests.select(
            "request_id", "requested_at", salt.alias("shard")
        )
        attempts = responses.filter(F.isnotnull("request_id")).select(
            "fetch_id", "request_id", "fetched_at", "http_status"
        )
        salted_attempts = deduplicate_stream(attempts).withColumn(
            "shard", F.pmod(F.hash("fetch_id"), F.lit(ATTEMPT_SHARDS))
        )
        status = F.col("http_status")
        latency = micros_between(F.col("requested_at"), F.col("fetched_at"))
        is_successful = status.isNotNull() & (
            (status == NO_GAMES_STATUS) | (status < FIRST_ERROR_STATUS)
        )
        matches = (
            salted_attempts.join(salted_requests, ["request_id", "shard"])
            .filter(latency.between(0, HOUR_MICROS))
            .withColumns(
                {"answered": is_successful, "latency_seconds": latency / SECOND_MICROS}
            )
            .select(*self._MATCHES.names)
        )
        return matches.writeStream.format("parquet").option(
            "path", f"{self.folder}/matches"
        )
