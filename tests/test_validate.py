"""Validation tags every failed rule, in rule order, and never loses a row."""

from __future__ import annotations

from tidemark.operators.validate import audit, positive, rejected_rows, required, tag_rejects, valid_rows


def test_reasons_in_rule_order_and_null_amount_rejected(spark):
    rows = [
        ("p1", 1, 10.0),
        ("p2", None, 5.0),
        (None, None, -1.0),
        ("p4", 4, None),  # NULL amount and nothing else wrong
        ("", 5, 0.0),  # a blank id counts as present
    ]
    df = spark.createDataFrame(rows, "payment_id string, order_id long, amount double")
    tagged = tag_rejects(df, required("payment_id", "order_id") + [positive("amount")])
    got = {r["payment_id"]: r["reject_reasons"] for r in tagged.collect()}
    assert got["p1"] == []
    assert got["p2"] == ["order_id"]
    assert got[None] == ["payment_id", "order_id", "amount"]
    assert got["p4"] == ["amount"]
    assert got[""] == ["amount"]
    counts = audit(tagged, "payments").first()
    assert counts["raw_rows"] == 5 == counts["valid_rows"] + counts["rejected_rows"]
    assert valid_rows(tagged).count() == 1
    assert rejected_rows(tagged).count() == 4
