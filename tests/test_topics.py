"""What is read from and written to Kafka, without a broker: options, columns and headers."""

from pyspark.sql import functions as F

from tickstream.sources.topics import KafkaTopic, as_kafka_records, with_headers


def test_reader_options_bound_a_batch():
    options = KafkaTopic("broker:9092", "fills", max_offsets_per_trigger=5000, headers=("token",)).reader_options()
    assert options["subscribe"] == "fills" and options["startingOffsets"] == "earliest"
    assert options["maxOffsetsPerTrigger"] == "5000" and options["includeHeaders"] == "true"
    assert "maxOffsetsPerTrigger" not in KafkaTopic("broker:9092", "fills").reader_options()


def test_records_name_their_topic_and_carry_headers(spark):
    messages = spark.createDataFrame([("k", "v", "a.b", "81F"), (None, "w", "a.c", None)], "key string, value string, topic string, token string")
    records = as_kafka_records(messages, F.col("topic"), token=F.col("token"), batch_id=F.lit(3))
    assert [(f.name, f.dataType.simpleString()) for f in records.schema.fields] == [
        ("key", "binary"),
        ("value", "binary"),
        ("topic", "string"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    assert "topic" not in KafkaTopic("broker:9092", "fills").writer_options()
    back = with_headers(records, ("token", "batch_id", "other")).select("topic", "token", "batch_id", "other").collect()
    assert [tuple(r) for r in back] == [("a.b", "81F", "3", None), ("a.c", None, "3", None)]
