"""Message-topic output and input.

A ``Topic`` is either a Kafka topic (``bootstrap_servers`` set) or, where no broker
is available, a folder of Parquet records with Kafka's columns (topic, key, value,
timestamp). Jobs build ``key``/``value`` columns and do not care which transport
carries them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

RECORD_SCHEMA = "topic string, key string, value string, timestamp timestamp"


@dataclass
class Topic:
    name: str
    folder: str | None = None
    bootstrap_servers: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def work_folder(self) -> str | None:
        """Where a job that streams into this topic's folder keeps its checkpoint, so that every run finds it.

        A Kafka topic has no folder: without a ``work`` folder of its own such a job would start anew on every
        call and send all rows again, so that is an error.
        """
        if self.folder is None:
            raise ValueError(f"a job that streams into the Kafka topic {self.name!r} needs a work folder for its checkpoint")
        return f"{self.folder.rstrip('/')}-work"

    def _records(self, df: DataFrame) -> DataFrame:
        key = F.col("key").cast("string") if "key" in df.columns else F.lit(None).cast("string")
        return df.select(F.lit(self.name).alias("topic"), key.alias("key"),
                         F.col("value").cast("string").alias("value"),
                         F.current_timestamp().alias("timestamp"))

    def write(self, df: DataFrame) -> DataFrame:
        """Publish a batch of ``key``/``value`` rows and return these.

        The returned rows are read from ``df`` again; pass ``stored`` rows where they must be the very ones sent.
        """
        records = self._records(df)
        if self.bootstrap_servers:
            (records.drop("timestamp").write.format("kafka")
             .option("kafka.bootstrap.servers", self.bootstrap_servers)
             .options(**self.options).save())
        else:
            records.write.mode("append").parquet(self.folder)
        return records.select("key", "value")

    def write_stream(self, df: DataFrame) -> DataStreamWriter:
        """Writer publishing a stream of ``key``/``value`` rows (add a checkpoint and start it)."""
        records = self._records(df)
        if self.bootstrap_servers:
            return (records.drop("timestamp").writeStream.format("kafka")
                    .option("kafka.bootstrap.servers", self.bootstrap_servers).options(**self.options))
        return records.writeStream.format("parquet").option("path", self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """All records published so far (from Kafka also with their partition and offset)."""
        if self.bootstrap_servers:
            return (spark.read.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
                    .option("subscribe", self.name).options(**self.options).load()
                    .select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                            F.col("value").cast("string").alias("value"), "timestamp"))
        return spark.read.schema(RECORD_SCHEMA).parquet(self.folder).where(F.col("topic") == self.name)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The topic as a stream (from Kafka also with each record's partition and offset)."""
        if self.bootstrap_servers:
            return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
                    .option("subscribe", self.name).options(**self.options).load()
                    .select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                            F.col("value").cast("string").alias("value"), "timestamp"))
        return spark.readStream.schema(RECORD_SCHEMA).parquet(self.folder).where(F.col("topic") == self.name)


def json_value(df: DataFrame, columns: list[str] | None = None, ntz_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") -> DataFrame:
    """``value`` = the row (or ``columns``) as a JSON object; NULL fields are written as null."""
    cols = columns or df.columns
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false", "timestampNTZFormat": ntz_format})
