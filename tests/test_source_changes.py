"""Source deletions, source files and rebuilt change logs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agora.operators.versions import state_as_of
from agora.plans import change_log
from agora.plans.deletes import DeletionMarks
from agora.plans.load import LOOKBACK, RawStore
from agora.plans.schedule import RunSchedule
from agora.schemas import CHANGE_LOGS, ORDER_REVIEWS, SELLERS, TABLES
from agora.sources import csv_io, files
from tests import fixture

T = dt.datetime


def test_deleted_rows_are_marked_and_live_again_when_they_return(spark, tmp_path):
    logs = {n: df for n, df in fixture.build(spark).items() if n in CHANGE_LOGS}
    store, w = RawStore(spark, str(tmp_path)), T(2017, 4, 1)
    store.load(logs, RunSchedule.single(w), LOOKBACK)
    without_o1 = {n: df.filter("order_id <> 'o1'") if "order_id" in df.columns else df for n, df in logs.items()}
    counts = lambda: {r.table_name: (r.raw_rows, r.deleted_rows, r.live_rows) for r in DeletionMarks(store).counts().collect()}
    for day in (1, 2):  # the second sync finds nothing new and keeps the first time
        DeletionMarks(store).sync(without_o1, T(2017, 4, day))
        assert counts() == {
            "order_headers": (3, 1, 2), "order_items": (3, 2, 1), "order_payments": (2, 1, 1), "order_reviews": (1, 1, 0),
            "customers": (2, 0, 2), "sellers": (2, 0, 2), "products": (3, 0, 3),
        }
    marked = DeletionMarks(store).raw("order_items").filter("_deleted_at IS NOT NULL").collect()
    assert {(r.order_id, r._deleted_at) for r in marked} == {("o1", w)}
    assert [r.order_id for r in DeletionMarks(store).live("order_items").collect()] == ["o3"]
    DeletionMarks(store).sync(logs, T(2017, 4, 3))
    assert all(deleted == 0 for _, deleted, _ in counts().values())
    with pytest.raises(ValueError, match="older than the watermark"):
        DeletionMarks(store).sync(logs, T(2017, 3, 1))


AWKWARD = [
    "two\nlines", "windows\r\nline", 'a "quoted" word', '"', "back\\slash\\", 'slash quote \\"', "a,b;c\td", "  spaces  ", "null", "NA", "😀 é",
    "#no comment", "\n", " ", "long " * 20000, None,
]


def test_awkward_texts_survive_source_files(spark, tmp_path):
    rows = [(f"r{i}", "o", i % 5, text, text, T(2017, 1, 1, 0, 0, i), None) for i, text in enumerate(AWKWARD)]
    reviews = spark.createDataFrame(rows, ORDER_REVIEWS.columns)
    csv_io.as_text(reviews).repartition(3).write.options(**csv_io.CSV_OPTIONS).csv(f"{tmp_path}/r.csv")
    back = files.read_source_file(spark, f"{tmp_path}/r.csv", ORDER_REVIEWS)
    assert back.schema == ORDER_REVIEWS.columns and sorted(back.collect()) == sorted(reviews.collect())


def test_source_files_keep_rows_with_unreadable_times(spark, tmp_path):
    (tmp_path / "r.csv").write_text(
        ",".join(ORDER_REVIEWS.column_names) + '\nr1,o1,5,"",,2017-02-30 10:00:00,soon\nr2,o1,,t,m,2017-02-03 10:00:00,2017-02-04\n'
    )
    found = files.read_source_file(spark, str(tmp_path / "r.csv"), ORDER_REVIEWS).orderBy("review_id").collect()
    assert [tuple(r) for r in found] == [
        ("r1", "o1", 5, None, None, None, None), ("r2", "o1", None, "t", "m", T(2017, 2, 3, 10), T(2017, 2, 4)),
    ]
    (tmp_path / "s.csv").write_text("seller_id,zip_code_prefix,city,state\ns,123,x,SP\n")
    assert files.read_source_file(spark, str(tmp_path / "s.csv"), SELLERS).first().zip_code_prefix == "00123"
    with pytest.raises(Exception, match="(?i)header"):
        files.read_source_file(spark, str(tmp_path / "s.csv"), ORDER_REVIEWS).collect()


def test_all_source_files_load_as_typed_tables(spark, tmp_path):
    source = fixture.build(spark)
    for name, spec in TABLES.items():
        csv_io.as_text(source[name].select(*spec.column_names)).write.options(**csv_io.CSV_OPTIONS).csv(f"{tmp_path}/in/{name}.csv")
    tables = files.load_source_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert {n: df.count() for n, df in tables.items()} == {n: df.count() for n, df in source.items()}


def test_rebuilt_log_gives_the_state_of_any_instant(spark):
    source = fixture.build(spark)
    logs = change_log.rebuild({n: source[n] for n in CHANGE_LOGS if n != "customers"}, source["customers"])
    assert all(logs[n].columns == CHANGE_LOGS[n].source_schema.fieldNames() for n in CHANGE_LOGS)
    at = lambda name, t: state_as_of(logs[name], CHANGE_LOGS[name].key, t)
    o1 = {t: at("order_headers", t).filter("order_id = 'o1'").first() for t in (T(2017, 1, 1, 11), T(2017, 1, 1, 12), T(2017, 1, 5), T(2018, 1, 1))}
    assert [r.order_status for r in o1.values()] == ["created", "approved", "shipped", "delivered"]
    assert [r.delivered_carrier_at is None for r in o1.values()] == [True, True, False, False]
    final = at("order_headers", T(2018, 1, 1)).select(*CHANGE_LOGS["order_headers"].column_names)
    assert sorted(final.collect()) == sorted(source["order_headers"].select(*final.columns).collect())
    # The carrier of o3 came before its approval: both stages show at the approval.
    assert [r.order_status for r in logs["order_headers"].filter("order_id = 'o3'").orderBy("updated_at").collect()] == ["created", "shipped", "delivered"]
    assert [(r.score, r.updated_at) for r in logs["order_reviews"].orderBy("updated_at").collect()] == [(None, T(2017, 1, 9)), (4, T(2017, 1, 11, 8))]
    assert {r.seller_id: r.updated_at for r in logs["sellers"].collect()} == {"s1": T(2017, 1, 1, 10), "s2": T(2017, 3, 1, 9)}
    assert logs["customers"].filter(F.col("customer_unique_id") == "u1").count() == 2
