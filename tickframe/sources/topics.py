"""Message topics: JSON messages decoded into the exchange's table schemas.

Trades, order commands and order events arrive as JSON messages on topics. ``parse_messages``
turns a frame of messages (``value``, ``partition``, ``offset``, ``timestamp``, the columns a
Kafka source gives) into rows of the matching table: the JSON is decoded with the table's
schema, an undecodable message becomes a row whose fields are all null, the arrival number
is built from the partition and offset, and the arrival time is the message timestamp.
``read_topic`` is the same on a live Kafka stream (the Kafka connector must be on the
classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickframe.sources.tables import schema_of

# Arrival columns that the topic itself supplies, per table.
ARRIVAL = {"trade_tape": "seq", "command_log": "seq", "order_events": "event_seq"}
# Offsets stay below 2^48 per partition, so (partition, offset) packs into one bigint that
# orders messages as they arrived within a partition.
OFFSET_BITS = 48


def payload_schema(name: str) -> StructType:
    return StructType([f for f in schema_of(name).fields if f.name not in (ARRIVAL[name], "received_at")])


def parse_messages(messages: DataFrame, name: str) -> DataFrame:
    """Rows of table ``name`` from its topic messages."""
    fields = payload_schema(name)
    body = F.from_json(F.col("value").cast("string"), fields, {"mode": "PERMISSIVE"})
    arrival = F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS) + F.col("offset").cast("bigint")
    decoded = messages.select(arrival.alias(ARRIVAL[name]), F.col("timestamp").alias("received_at"), body.alias("_m"))
    return decoded.select(ARRIVAL[name], "received_at", *[F.col(f"_m.{f.name}").alias(f.name) for f in fields.fields])


def read_topic(spark: SparkSession, servers: str, topic: str, name: str, starting: str = "earliest") -> DataFrame:
    """Stream table ``name`` off a Kafka topic, from ``starting`` offsets (trades are read from
    the latest offset by the live jobs, commands and events from the earliest)."""
    messages = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return parse_messages(messages, name)
