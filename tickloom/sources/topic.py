"""Topic helpers. A location is either `kafka://HOST:PORT[,HOST:PORT]/TOPIC` or a directory.

Kafka requires Spark's `spark-sql-kafka-0-10` connector on the classpath.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_SCHEME = "kafka://"


def is_kafka(location: str) -> bool:
    return location.startswith(_SCHEME)


def kafka_read_options(location: str) -> dict[str, str]:
    servers, topic = _parse_kafka_location(location)
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }


def kafka_write_options(location: str) -> dict[str, str]:
    servers, topic = _parse_kafka_location(location)
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "all"}


def from_kafka_columns(records: DataFrame) -> DataFrame:
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("msg_timestamp"),
    )


def to_kafka_columns(messages: DataFrame) -> DataFrame:
    return messages.select(col("msg_key").alias("key"), col("msg_value").alias("value"))


def _parse_kafka_location(location: str) -> tuple[str, str]:
    servers, _, topic = location.removeprefix(_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {_SCHEME}HOST:PORT/TOPIC, got {location}")
    return servers, topic
