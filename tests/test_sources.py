"""Round trips through the CSV export and the document collections, and the JDBC read options."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from tests import fixture as FX
from tripcast import schema as S
from tripcast.sources import jdbc_read_options, read_csv, read_documents, write_csv, write_documents
from tripcast.sources.documents import COMPARABLE_NAMES, stored_schema, under_schema


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def training_rows(spark):
    """Made-up training rows whose text needs quoting: commas, quotes, line breaks, padding, non-ASCII."""
    ts = dt.datetime(2025, 5, 19, 23, 59, 59, 999999)
    base = [1, 2, "A", 1, 1, "T1", "R03", "Daily Pass ", "VC4", ts, ts, "AB 12 CD 3456", 1, dt.date(2025, 5, 20)]
    odd = [
        [7, None, "a", None, 2, " T2 ", None, 'say "hi", then\nleave', "VC1", None, ts, "", 0, dt.date(2025, 5, 19)],
        [8, 9, "R", 3, 0, "T3", "R01", "Ünïcødé – Zone B, 北", None, ts, ts, None, 0, None],
    ]
    rows = [tuple(base + [1, 0, 1, 0, 0, 0, 1])] + [tuple(r + [0] * 7) for r in odd]
    return spark.createDataFrame(rows, S.TRAINING_ROWS)


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = training_rows(spark)
    path = os.path.join(scratch, "rows.csv")
    write_csv(df, path, header=False)
    back = read_csv(spark, path, S.TRAINING_ROWS, header=False)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    first_line = open(next(p for p in (os.path.join(path, f) for f in sorted(os.listdir(path))) if p.endswith(".csv"))).readline()
    assert not first_line.startswith("txn_id")


def test_csv_refuses_an_existing_path(spark, scratch):
    path = os.path.join(scratch, "rows.csv")
    write_csv(training_rows(spark), path)
    before = sorted(os.listdir(path))
    with pytest.raises(AnalysisException):
        write_csv(training_rows(spark), path)
    assert sorted(os.listdir(path)) == before


def test_documents_match_field_names_without_case(spark, scratch):
    path = os.path.join(scratch, "docs")
    os.makedirs(path)
    # Made-up documents with field names in three spellings and absent fields.
    with open(os.path.join(path, "part-0.json"), "w") as f:
        f.write('{"docId": "d1", "TXNID": 5, "tagId": " T1 ", "EXITPLAZAID": "004101", '
                '"exitTs": "2025-05-01T10:00:00.123456", "posted_TS": "2025-05-01T12:00:00", "extra": 1}\n')
        f.write('{"DOC_ID": "d2", "txn_id": 6, "TAG_ID": "T2", "exit_ts": "2025-05-02T00:00:00"}\n')
    rows = {r.doc_id: r for r in read_documents(spark, path, S.QUALIFIED_TRIPS).collect()}
    assert rows["d1"].tag_id == " T1 " and rows["d1"].txn_id == 5 and rows["d1"].exit_plaza_id == "004101"
    assert rows["d1"].exit_ts == dt.datetime(2025, 5, 1, 10, 0, 0, 123456)
    assert rows["d2"].posted_ts is None and rows["d2"].exit_plaza_id is None
    assert read_documents(spark, path, S.QUALIFIED_TRIPS).columns == S.QUALIFIED_TRIPS.fieldNames()


def test_documents_append_and_read_back(spark, scratch):
    path = os.path.join(scratch, "scores")
    rows = [("T1", "004101", 0.1 + 0.2), ("T2", "004102", None), ("T3", "004103", 1e-300)]
    df = spark.createDataFrame(rows, S.SCORES)
    write_documents(df, path)
    write_documents(df, path)
    back = sorted(map(tuple, read_documents(spark, path, S.SCORES).collect()), key=str)
    assert back == sorted(rows * 2, key=str)


def test_jdbc_options_split_by_txn_id():
    opts = jdbc_read_options("jdbc:derby:memory:x", "txns", "txn_id", 1, 1000, 16, schema=S.TOLL_PLAZAS)
    assert opts["partitionColumn"] == "txn_id" and opts["numPartitions"] == "16"
    assert opts["fetchsize"] == "100000"
    assert opts["customSchema"].startswith("plaza_id string, plaza_name string")
    with pytest.raises(ValueError):
        jdbc_read_options("jdbc:x", "t", "txn_id")


def test_conform_keeps_the_schema_when_empty(spark):
    from pyspark.sql import functions as F

    from tripcast.operators.training import conform_training_rows

    empty = FX.txns(spark, rows=[])
    labelled = empty.select(
        F.lit(0).alias("lag_7"), *reversed(empty.columns), F.lit(1).alias("event"),
        F.lit(None).cast("date").alias("anchor_date"), *[F.lit(0).alias(f"lag_{k}") for k in range(1, 7)],
        F.lit("x").alias("note"),
    )
    out = conform_training_rows(labelled)
    assert out.count() == 0
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in S.TRAINING_ROWS.fields]


def test_money_keeps_two_places(spark):
    df = FX.txns(spark).where("txn_id = 4")
    assert df.first().discount_amount == Decimal("2.50")


@pytest.mark.parametrize(
    "document,error",
    [
        ('{"tagId": "A", "tag_id": "A", "TXN_ID": 7}', None),
        ('{"tagId": "A", "tag_id": "B", "txn_id": 7}', "tag_id"),
        ('{"tag_id": "A", "txn_id": "seven"}', "txn_id"),
        ('{"tag_id": "A", "txn_', "(?i)malformed"),
    ],
)
def test_unreadable_documents_raise(spark, tmp_path, document, error):
    """Documents made up for the test, three of them damaged on purpose."""
    (tmp_path / "part.json").write_text(document + "\n")
    df = read_documents(spark, str(tmp_path), T.StructType().add("tag_id", "string").add("txn_id", "long"))
    if error is None:
        assert [tuple(r) for r in df.collect()] == [("A", 7)]
    else:
        with pytest.raises(Exception, match=error):
            df.collect()


def test_stored_names_map_to_declared_ones(spark):
    schema = T.StructType().add("tag_id", T.StringType()).add("exit_ts", T.TimestampNTZType())
    assert stored_schema(schema).fieldNames() == ["tagid", "exitts"]
    stored = spark.createDataFrame([("T1", None)], stored_schema(schema))
    assert under_schema(stored, schema).columns == ["tag_id", "exit_ts"]
    rename = COMPARABLE_NAMES["$replaceWith"]["$arrayToObject"]["$map"]["in"]["k"]
    assert rename == {"$toLower": {"$replaceAll": {"input": "$$this.k", "find": "_", "replacement": ""}}}
