import json

from pyspark.sql import functions as F

from tickstream.operators.messages import decode, decoded_trades, landed_messages, landing_lines
from tickstream.operators.trades import typed_trades
from tickstream.sources.landing import LandingTable
from tickstream.sources.schemas import TOPIC_MESSAGE_SCHEMA

TOPIC = "tradecap.bourse.fills"

# Made-up message values covering each way a value can be encoded or broken.
VALUES = [
    ('"{\\"stock\\":\\"ALFA\\",\\"price\\":\\"1\\"}"', "accepted", "double", 1.0),
    ('{"stock":"ALFA","price":"1"}', "accepted", "plain", 1.0),
    ('{"stock":"ALFA","price":2.5}', "accepted", "plain", 2.5),
    ('{"stock":"ALFA","price":{"$numberDouble":"2.5"}}', "accepted", "plain", None),
    ('{"_id":"plain","stock":"ALFA","price":"1"}', "accepted", "plain", 1.0),
    ('{"stock":"ALFA","qty":5,"received_time":"old"}', "accepted", "plain", None),
    ('{"Stock":"ALFA"}', "no_stock", "plain", None),
    ('{}', "no_stock", "plain", None),
    ('{"stock":null}', "no_stock", "plain", None),
    ('{bad', "not_json", None, None),
    ('{"stock": "AL', "not_json", None, None),
    ('[1]', "not_object", None, None),
    ('"hi"', "not_object", None, None),
    ('42', "not_object", None, None),
    ('null', "not_object", None, None),
    (None, "null_value", None, None),
    ('{"stock":"ALFA"} junk', "not_json", None, None),
    ('{"stock":"ALFA"}{"stock":"BETA"}', "not_json", None, None),
    ("{'stock':'ALFA'}", "not_json", None, None),
    ('{"stock":"ALFA","price":"1","x":{"a":1,"a":2}}', "accepted", "plain", 1.0),
    ('{"stock":"BETA","price":"2","stock":"ALFA","price":"1"}', "accepted", "plain", 1.0),
    ('\n"{\\"stock\\":\\"ALFA\\",\\"price\\":\\"1\\"}"', "accepted", "double", 1.0),
    ('{"stock":"ALFA"}] junk', "not_json", None, None),
    ('{"stock":"ALFA"},0', "not_json", None, None),
    ('{"stock":"ALFA","price":NaN}', "not_json", None, None),
    ('"{\\"stock\\":\\"ALFA\\"}] junk"', "not_object", None, None),
    ('', "not_json", None, None),
    ('{"_id":{"$oid":7},"type":7,"stock":"ALFA","price":1.5}', "accepted", "plain", 1.5),
    ('{"stock":"ALFA","n":%s,"x":[%s],"b":1.5,"s":"é\\n"}' % ("9" * 45, "8" * 41), "accepted", "plain", None),
    ('{"stock":"ALFA","received_offset":"own","_landing":{"offset":1}}', "accepted", "plain", None),
]


def messages(spark):
    import datetime as dt

    rows = [
        (None, None if v is None else bytearray(v.encode()), TOPIC, 0, i, dt.datetime(2024, 3, 4, 3, 45, 0, i), 0)
        for i, (v, *_rest) in enumerate(VALUES)
    ]
    return spark.createDataFrame(rows, TOPIC_MESSAGE_SCHEMA)


def test_outcomes_and_encodings(spark):
    out = decode(messages(spark)).orderBy("offset").select("outcome", "encoding").collect()
    assert [(r[0], r[1]) for r in out] == [(o, e) for _v, o, e, _p in VALUES]


def test_decoded_trade_fields(spark):
    rows = {r["offset"]: r for r in decoded_trades(messages(spark)).collect()}
    accepted = [i for i, (_v, o, _e, _p) in enumerate(VALUES) if o == "accepted"]
    assert sorted(rows) == accepted
    for i in accepted:
        assert rows[i]["stock"] == "ALFA"
        assert rows[i]["price"] == VALUES[i][3]
    assert rows[4]["trade_id"] is None
    assert (rows[27]["trade_id"], rows[27]["type"]) == (None, None)


def landed(spark, tmp_path):
    table = LandingTable(spark, str(tmp_path / "landing"))
    table.append(landing_lines(messages(spark)), 0)
    return table


def test_landed_documents_keep_every_field(spark, tmp_path):
    rows = {r["offset"]: r for r in landed_messages(landed(spark, tmp_path).read()).collect()}
    assert sorted(rows) == [i for i, (_v, outcome, *_rest) in enumerate(VALUES) if outcome == "accepted"]
    for i, row in rows.items():
        document = json.loads(VALUES[i][0])
        document = json.loads(document) if isinstance(document, str) else document
        time = f"2024-03-04T03:45:00.{i:06d}"
        assert json.loads(row["document"]) == {**document, "received_time": time}
        assert (row["partition"], row["received_time"], row["received_date"].isoformat()) == (0, time, "2024-03-04")


def test_rejected_messages_land_beside_the_accepted_ones(spark, tmp_path):
    rows = {r["offset"]: r for r in landed(spark, tmp_path).rejects().collect()}
    expected = {i: (outcome, value) for i, (value, outcome, *_rest) in enumerate(VALUES) if outcome != "accepted"}
    assert {i: (r["reason"], r["raw"]) for i, r in rows.items()} == expected


def test_landed_records_read_back_like_decoded_messages(spark, tmp_path):
    read = typed_trades(landed(spark, tmp_path).read_records(), keep=["received_offset"])
    columns = ["trade_id", "stock", "type", "price", "previous_price"]
    got = {r["received_offset"]: r[:5] for r in read.select(*columns, "received_offset").collect()}
    assert got == {r["offset"]: r[:5] for r in decoded_trades(messages(spark)).select(*columns, "offset").collect()}


def test_other_topics_are_not_read(spark):
    df = messages(spark).withColumn("topic", F.lit("tradecap.bourse.quotes"))
    assert decoded_trades(df).count() == 0
