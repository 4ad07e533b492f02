"""Connectors: CSV and Avro landings read through the operators give the same Silver tables."""

from __future__ import annotations

from tidemark.operators.validate import row_counts
from tidemark.plans.silver import Silver
from tidemark.plans.sources import Sources
from tidemark.plans.specs import PAYMENTS, SHIPMENTS
from tidemark.session import run_folder
from tidemark.sources.files import FileSource, describe, preview, read_avro, read_csv

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def canon(df):
    return sorted(map(repr, df.collect()))


def land_csv(df, path):
    (
        df.write.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def test_csv_landing_round_trip_keeps_padding_and_gives_same_silver(spark, odd_dir):
    base = Silver.at(spark, odd_dir)
    folder = run_folder(spark, "test-csv")
    land_csv(base.raw("payments"), f"{folder}/payments")
    land_csv(base.raw("shipments"), f"{folder}/shipments")
    sources = (
        Sources.extracts(odd_dir)
        .with_source("payments", FileSource(f"{folder}/payments", "csv", columns=PAYMENTS.columns))
        .with_source("shipments", FileSource(f"{folder}/shipments", "csv", columns=SHIPMENTS.columns))
    )
    from_csv = Silver(spark, sources)
    assert canon(from_csv.raw("payments")) == canon(base.raw("payments"))
    for name in ("payments", "shipments"):
        assert canon(from_csv.table(name)) == canon(base.table(name))
        assert canon(from_csv.rejected(name)) == canon(base.rejected(name))


def test_csv_inference_reads_every_row(spark, small_dir):
    folder = run_folder(spark, "test-csv-infer")
    raw = Silver.at(spark, small_dir).raw("payments")
    land_csv(raw, folder)
    inferred = read_csv(spark, folder, infer=True)
    assert inferred.count() == raw.count()
    assert inferred.columns == raw.columns
    declared = read_csv(spark, folder, columns=list(raw.columns))
    assert {t for _, t in declared.dtypes} == {"string"}


def test_avro_event_log_round_trip(spark, odd_dir):
    base = Silver.at(spark, odd_dir)
    folder = run_folder(spark, "test-avro")
    base.raw("web_events").write.format(AVRO).save(folder)
    assert canon(read_avro(spark, folder)) == canon(base.raw("web_events"))
    from_avro = Silver(spark, Sources.extracts(odd_dir).with_source("web_events", FileSource(folder, "avro")))
    assert canon(from_avro.table("web_events")) == canon(base.table("web_events"))
    schema = {r["column_name"]: r["data_type"] for r in describe(read_avro(spark, folder), "web_events").collect()}
    assert schema["customer_id"] == "bigint" and schema["event_ts"] == "string"


def test_preview_and_row_counts(spark, small_dir):
    base = Silver.at(spark, small_dir)
    rows = preview(base.raw("web_events"), 5).collect()
    assert len(rows) == 5
    counts = {r["table_name"]: r["rows"] for r in row_counts({"a": base.customers, "b": base.suppliers}).collect()}
    assert counts == {"a": base.customers.count(), "b": base.suppliers.count()}


def test_csv_columns_are_found_by_name(spark, tmp_path):
    import pytest

    (tmp_path / "t.csv").write_text('b,a\n1,"x\ny"\n')
    got = read_csv(spark, str(tmp_path), columns=["a", "b"], multi_line=True).collect()
    assert [tuple(r) for r in got] == [("x\ny", "1")]
    with pytest.raises(Exception, match="missing"):
        read_csv(spark, str(tmp_path), columns=["a", "missing"])
