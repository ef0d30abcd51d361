"""The order funnel on hand-worked orders."""

from __future__ import annotations

import datetime as dt

from agora.plans import fulfilment


def test_order_status_funnel(spark):
    day = lambda d, h=0: dt.datetime(2018, 3, d, h)
    rows = [
        ("a", day(1), day(1, 2), day(2), day(4)),
        ("b", day(5), day(5, 1), None, None),
        ("c", day(6), day(5), day(7), None),  # approved before it was placed: reached with the purchase
        ("d", None, day(5), day(7), None),
    ]
    schema = "order_id string, purchased_at timestamp_ntz, approved_at timestamp_ntz, delivered_carrier_at timestamp_ntz, delivered_customer_at timestamp_ntz"
    found = [tuple(r) for r in fulfilment.order_status_funnel(spark.createDataFrame(rows, schema)).collect()]
    assert found == [(dt.date(2018, 3, 1), 3, 3, 2, 1, 1.0, 23.0, 48.0)]
