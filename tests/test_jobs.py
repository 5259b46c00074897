"""Tests for the outputs written by the publishing jobs."""

from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_rows,
    read_parquet_rows,
    write_tables,
)
from vialflow import cli
from vialflow.catalog import get_reference_sql
from vialflow.demand.queries import medicine_directory, monthly_demand_change
from vialflow.forecast import holt_winters
from vialflow.forecast.queries import series_manifest
from vialflow.orders.queries import order_record_build
from vialflow.plans import jobs, queries
from vialflow.schema import (
    CSV_HEADERS,
    NUMBER_COLUMNS,
    RECORD_COLUMNS,
    MissingColumnsError,
)


def test_feature_csv_places_ids_after_locations_and_zero_fills_numeric_nulls(
    spark, awkward_dir, small_dir, tmp_path
):
    queries.feature_table_job(spark, small_dir, str(tmp_path))
    queries.feature_table_job(spark, awkward_dir, str(tmp_path))
    csv_rows = read_csv_rows(tmp_path / "features_csv")
    export = read_parquet_rows(awkward_dir, "order_exports")
    next_column = dict(pairwise(csv_rows[0]))

    assert len(csv_rows[0]) == 33
    assert next_column["Retailer Location"] == "Retailer ID"
    assert next_column["Distributor Location"] == "Distributor ID"
    assert next_column["Manufacturer Location"] == "Manufacturer ID"
    assert next_column["Raw Material Supplier Location"] == "RMS ID"
    assert all(
        row[CSV_HEADERS[column]] for row in csv_rows for column in NUMBER_COLUMNS
    )
    assert "" in {row["Order Date"] for row in csv_rows}
    for column in ("medicine_name", "description"):
        assert sorted(row[CSV_HEADERS[column]] for row in csv_rows) == sorted(
            row[column] or "" for row in export
        )


def test_order_records_round_trip_through_csv_to_feature_table(
    spark, awkward_dir, tmp_path
):
    records = order_record_build(spark, awkward_dir, str(tmp_path))
    assert list(read_csv_rows(tmp_path / "order_records_csv")[0]) == list(
        CSV_HEADERS.values()
    )
    queries.feature_table_job(
        spark, awkward_dir, str(tmp_path), f"{tmp_path}/order_records_csv", strict=True
    )
    features = spark.read.parquet(f"{tmp_path}/features")
    # Empty CSV fields are read as null.
    expected = records.select(*RECORD_COLUMNS).replace("", None).fillna(0)
    actual = features.select(*RECORD_COLUMNS)
    assert_same_rows(actual.collect(), expected.to(actual.schema).collect())


@pytest.mark.usefixtures("as_if_large")
def test_history_ends_at_cutoff_date_and_is_sorted_by_medicine(
    spark, small_dir, tmp_path
):
    queries.historical_demand_job(spark, small_dir, str(tmp_path))
    history = queries.historical_demand_job(
        spark, small_dir, str(tmp_path), cutoff=date(2022, 3, 15)
    )
    expected_sql = """SELECT medicine_name, date_trunc('month', order_date)::DATE AS month_start,
            sum(coalesce(order_qty, 0))::BIGINT AS total_qty
        FROM drug_orders WHERE medicine_name IS NOT NULL AND order_date <= '2022-03-15' GROUP BY ALL"""
    assert_matches_sql(history, expected_sql, small_dir)
    files = sorted(tmp_path.glob("historical_demand/*.parquet"))
    names = [
        name
        for path in files
        for name in pq.read_table(path)["medicine_name"].to_pylist()
    ]
    assert len(files) > 1 and names == sorted(names)


def test_spike_manifest_references_all_outputs(spark, awkward_dir, tmp_path):
    result = queries.spike_analysis_job(spark, awkward_dir, str(tmp_path)).collect()
    manifest = spark.read.parquet(f"{tmp_path}/spike_manifest")
    assert_matches_sql(
        manifest.select(manifest.columns[:7]),
        get_reference_sql(series_manifest),
        awkward_dir,
    )
    fitted_entries = manifest.filter("spike_models_path IS NOT NULL").collect()
    names = {entry.medicine_name for entry in fitted_entries}
    assert {"Abc 0.5%", "Abc-0/5%"} < names == {row.medicine_name for row in result}

    models, history, forecast, spikes = map(spark.read.parquet, fitted_entries[0][7:])
    assert_same_rows(holt_winters.forecast(models).collect(), forecast.collect())
    assert history.count() + forecast.count() == len(result)
    assert spikes.count() == sum(row.spike_orders or 0 for row in result)


def test_refresh_resumes_after_interruption_and_detects_changed_settings(
    spark, small_dir, tmp_path, monkeypatch
):
    executed_jobs = []
    interrupt_after = {"publish_history"}

    def make_spy(name: str, job):
        def wrapper(*args, **kwargs):
            executed_jobs.append(name)
            job(*args, **kwargs)
            if name in interrupt_after:
                raise KeyboardInterrupt

        return wrapper

    for name in ("publish_features", "publish_history", "publish_dashboard"):
        monkeypatch.setattr(jobs, name, make_spy(name, getattr(jobs, name)))
    with pytest.raises(KeyboardInterrupt):
        queries.full_refresh_job(spark, small_dir, str(tmp_path))
    interrupt_after.clear()
    queries.full_refresh_job(spark, small_dir, str(tmp_path))
    queries.full_refresh_job(spark, small_dir, str(tmp_path))
    assert executed_jobs == [
        "publish_features",
        "publish_history",
        "publish_history",
        "publish_dashboard",
    ]

    interrupt_after.add("publish_history")
    with pytest.raises(KeyboardInterrupt):
        queries.full_refresh_job(
            spark, small_dir, str(tmp_path), cutoff=date(2021, 1, 31)
        )
    interrupt_after.clear()
    counts = queries.full_refresh_job(spark, small_dir, str(tmp_path))
    assert_matches_sql(counts, get_reference_sql(queries.full_refresh_job), small_dir)


def test_refresh_validates_columns_before_writing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", cities=[])
    (tmp_path / "export.csv").write_text("Name,Order Date\nA,2024-01-01\n")
    with pytest.raises(MissingColumnsError, match="expiry_date"):
        queries.full_refresh_job(
            spark, data_dir, f"{tmp_path}/out", export_path=f"{tmp_path}/export.csv"
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.usefixtures("spark")
def test_cli_passes_options_and_saves_result(small_dir, tmp_path, capsys):
    options = [
        "--medicines",
        "Ombrathex",
        "No Such",
        "--date-column",
        "expiry_date",
        "--save-in",
        str(tmp_path),
    ]
    cli.main(["medicine_demand_pivot", small_dir, *options])
    saved = pq.read_table(tmp_path / "medicine_demand_pivot")
    assert saved.column_names == [
        "month_start",
        "ombrathex",
        "no_such",
        "other_medicines",
    ]
    assert max(saved["month_start"].to_pylist()).year == 2027
    assert "other_medicines" in capsys.readouterr().out
