"""Message topics backed by Kafka or by a folder that emulates the broker.

Both expose messages as rows of `shard`, `msg_offset`, `payload` and `arrived_at`. Offsets increase
within a shard but are not contiguous, and a message may be delivered more than once.
"""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, encode, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tillstream.sinks.tables import AppendLog
from tillstream.sources.tables import read_files, stream_files

MESSAGE_ID = ("shard", "msg_offset")


@dataclass(frozen=True)
class Subscription:
    """Consumer settings for a topic. After the first start, offsets come from the checkpoint."""

    group: str
    state_path: str
    """Per-consumer folder that stores the starting offsets."""
    from_latest: bool = False
    files_per_batch: int | None = None


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package on the classpath."""

    servers: str
    name: str

    def consumer_options(self, subscription: Subscription) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "kafka.group.id": subscription.group,
            "startingOffsets": "latest" if subscription.from_latest else "earliest",
        }

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        return parse_kafka_records(reader.option("subscribe", self.name).load())

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.consumer_options(subscription)
        )
        return parse_kafka_records(reader.load())

    def publisher(self, lines: DataFrame, producer_id: str) -> DataStreamWriter:
        """Publish each `line` unkeyed, at least once: Spark resends a partial batch on restart."""
        writer = lines.select(
            encode("line", "UTF-8").alias("value")
        ).writeStream.format("kafka")
        return writer.options(**self.producer_options()).option(
            "kafka.client.id", producer_id
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files under `path`."""

    path: str
    shards: int = 16

    def read(self, spark: SparkSession) -> DataFrame:
        return read_files(spark, self.path, "behavior_topic")

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        messages = stream_files(
            spark, self.path, "behavior_topic", subscription.files_per_batch
        )
        if not subscription.from_latest:
            return messages
        offset_log = AppendLog(spark, subscription.state_path)
        latest_offsets = (
            self.read(spark).groupBy("shard").agg(F.max("msg_offset").alias("_end"))
        )
        offset_log.write(latest_offsets, revision=0)
        joined_df = messages.join(offset_log.read(), "shard", "left")
        return joined_df.filter("_end IS NULL OR msg_offset > _end").drop("_end")

    def publisher(self, lines: DataFrame, producer_id: str) -> DataStreamWriter:
        """Write each `line` exactly once, using `seq` (unique across producers) as its offset."""
        messages = lines.select(
            pmod(xxhash64("seq"), lit(self.shards)).alias("shard"),
            col("seq").alias("msg_offset"),
            col("line").alias("payload"),
            current_timestamp().alias("arrived_at"),
        )
        segments = AppendLog(lines.sparkSession, f"{self.path}/{producer_id}")
        segments.files.make_folder(segments.path)
        return messages.writeStream.foreachBatch(segments.write)


def open_topic(uri: str) -> KafkaTopic | FolderTopic:
    """Open a Kafka topic for `kafka://host:port,host:port/name`, otherwise a folder topic."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "kafka":
        return KafkaTopic(parsed_uri.netloc, parsed_uri.path.strip("/"))
    return FolderTopic(uri)


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        col("partition").cast("bigint").alias("shard"),
        col("offset").alias("msg_offset"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("arrived_at"),
    )
