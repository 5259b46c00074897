"""Tests for downstream jobs that read the published outputs of other jobs."""

import itertools
from datetime import date, datetime

import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_monthly_orders,
    order_book,
    get_physical_plan,
    write_tables,
)
from vialflow.catalog import get_reference_sql
from vialflow.forecast import holt_winters
from vialflow.orders.queries import order_updates_merge
from vialflow.plans import queries, revision
from vialflow.schema import MissingColumnsError


def test_dashboard_reads_only_published_tables(spark, tmp_path, caplog):
    undated_orders = [{"medicine_name": "A", "order_qty": 5}]
    orders = order_book(
        make_monthly_orders("A", [10, 40]),
        undated_orders,
        make_monthly_orders("B", [7]),
    )
    queries.dashboard_tables_job(
        spark, write_tables(tmp_path / "in", drug_orders=orders), str(tmp_path)
    )
    view = queries.medicine_dashboard_job(
        spark, "no such folder", "A", published_dir=str(tmp_path)
    )
    assert sorted(row[:4] for row in view.collect()) == [
        ("key_figures", "avg_monthly_qty", None, 25),
        ("key_figures", "peak_monthly_qty", None, 40),
        ("key_figures", "total_qty", None, 55),
        ("orders", "1", date(2020, 1, 1), 10),
        ("orders", "2", date(2020, 2, 1), 40),
        ("orders", "3", None, 5),
        ("spike_change", "2020-01", date(2020, 1, 1), None),
        ("spike_change", "2020-02", date(2020, 2, 1), 30),
    ]
    assert get_physical_plan(view).count(
        "EqualTo(medicine_name,A)"
    ) == 3 and "Exchange" not in get_physical_plan(view)
    assert "nothing for the section 'forecast'" in caplog.text
    assert queries.medicine_dashboard_job(
        spark, "no such folder", "a", published_dir=str(tmp_path)
    ).isEmpty()


@pytest.fixture
def feature_csv(tmp_path) -> str:
    header = "RMS ID,Name,Quantity of Order,Order Date,Expiry Date,Retailer Location,RMS ID,Distributor Location"
    order_dates = [
        date(year, month, 5) for year in (2020, 2021) for month in range(1, 13)
    ]
    lines = [
        f'RMS-1,"A\nB",{day.month + 0.5},{day},2025-01-01,X,RMS-1,X'
        for day in order_dates
    ]
    (tmp_path / "features.csv").write_text("\n".join([header, *lines]))
    return f"{tmp_path}/features.csv"


@pytest.mark.parametrize(
    ("analysis", "table", "rows"),
    [
        ("history", "historical_demand", 24),
        ("forecast", "demand_forecast", 12),
        ("spikes", "spike_manifest", 36),
        ("expiry", "expiry_predictions", 24),
        ("heat", "heat_points", 48),
        ("dashboard", "key_figures", 1),
    ],
)
def test_each_analysis_runs_from_feature_csv(
    spark, tmp_path, feature_csv, analysis, table, rows
):
    data_dir = write_tables(
        tmp_path / "in", cities=[{"city": "X", "latitude": 1.0, "longitude": 2.0}]
    )
    assert (
        queries.feature_csv_analysis_job(
            spark, data_dir, analysis, feature_csv, f"{tmp_path}/out"
        ).count()
        == rows
    )
    assert (tmp_path / "out" / table).exists()
    assert (tmp_path / "out" / "historical_demand").exists() == (analysis == "history")


def test_analysis_reads_feature_table_and_reports_missing_columns(
    spark, small_dir, tmp_path
):
    queries.feature_table_job(spark, small_dir, str(tmp_path))
    history = queries.feature_csv_analysis_job(
        spark, "no such folder", features_path=f"{tmp_path}/features"
    )
    filtered_history = history.filter("medicine_name != ''")
    assert_matches_sql(
        filtered_history, get_reference_sql(queries.feature_csv_analysis_job), small_dir
    )
    (tmp_path / "narrow.csv").write_text("Name,Order Date\nA,2024-01-01\n")
    with pytest.raises(
        MissingColumnsError, match="the history analysis needs .* order_qty"
    ):
        queries.feature_csv_analysis_job(
            spark, small_dir, features_path=f"{tmp_path}/narrow.csv"
        )


@pytest.fixture
def revised_dir(tmp_path) -> str:
    series = {"Gone": [3], "Moved": [10] * 24, "Same": [5] * 24}
    orders = order_book(
        *(make_monthly_orders(name, quantities) for name, quantities in series.items())
    )
    version = {"changed_at": datetime(2025, 1, 2)}
    updates = [
        {
            **orders[0],
            **version,
            "update_id": 1,
            "medicine_name": "New",
            "order_date": date(2024, 7, 1),
        },
        {**orders[5], **version, "update_id": 2, "order_qty": 100},
        {**orders[30], **version, "update_id": 3, "stage": "Ret"},
    ]
    return write_tables(tmp_path / "in", drug_orders=orders, order_updates=updates)


def test_revision_refits_only_changed_medicines_and_matches_full_run(
    spark, tmp_path, revised_dir, monkeypatch
):
    fitted_medicines = []
    tune = holt_winters.tune
    output_dir = tmp_path / "out"

    def tune_spy(series, **kwargs):
        fitted_medicines.append(sorted(row.medicine_name for row in series.collect()))
        return tune(series, **kwargs)

    monkeypatch.setattr(holt_winters, "tune", tune_spy)
    rows = sorted(
        queries.revised_orders_publish_job(
            spark, revised_dir, str(output_dir)
        ).collect()
    )
    assert [row[:5] for row in rows] == [
        ("Gone", "removed", None, None, None),
        ("Moved", "changed", 330, 330, 1),
        ("New", "added", 3, 0, None),
        ("Same", "unchanged", 120, 120, 0),
    ]
    assert fitted_medicines == [["Moved", "Same"], ["Moved"]] and rows[
        3
    ].forecast_year_qty == pytest.approx(60)

    files = sorted(output_dir.rglob("*.parquet"))
    assert (
        sorted(
            queries.revised_orders_publish_job(
                spark, revised_dir, str(output_dir)
            ).collect()
        )
        == rows
    )
    assert sorted(output_dir.rglob("*.parquet")) == files

    full_run = revision.PublishedAnalyses(spark, f"{tmp_path}/full", date(2024, 6, 30))
    full_run.open_with(order_updates_merge(spark, revised_dir))
    for table in (*revision.TABLES, revision.NAMES_TABLE):
        path_mapping = {
            f"{tmp_path}/full/{name}": f"{output_dir}/{name}"
            for name in revision.TABLES
        }
        expected = spark.read.parquet(f"{tmp_path}/full/{table}").replace(path_mapping)
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/{table}").collect(), expected.collect()
        )


def test_revision_recovers_from_failure_between_table_writes(
    spark, tmp_path, revised_dir, monkeypatch
):
    publish = revision.publish_by_medicine

    def fail_on_key_figures(df, output_dir, table, *sort_columns):
        return (
            1 / 0
            if table == "key_figures"
            else publish(df, output_dir, table, *sort_columns)
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(revision, "publish_by_medicine", fail_on_key_figures)
        queries.revised_orders_publish_job(spark, revised_dir, f"{tmp_path}/out")
    rows = queries.revised_orders_publish_job(
        spark, revised_dir, f"{tmp_path}/out"
    ).collect()
    assert {row.medicine_name: row.total_qty for row in rows} == {
        "Gone": None,
        "Moved": 330,
        "New": 3,
        "Same": 120,
    }


@pytest.mark.usefixtures("as_if_large")
def test_revision_matches_sql_on_edge_case_data(spark, awkward_dir):
    expected_sql = f"""WITH sides AS (
            SELECT false AS after, medicine_name, row_id, order_date, coalesce(order_qty, 0) AS qty FROM drug_orders
            UNION ALL
            SELECT true, medicine_name, row_id, order_date, coalesce(order_qty, 0)
            FROM ({get_reference_sql(order_updates_merge)})
        )
        SELECT medicine_name,
            CASE WHEN bool_and(after) THEN 'added' WHEN NOT bool_or(after) THEN 'removed'
                WHEN count(*) = 2 * count(DISTINCT (row_id, order_date, qty)) THEN 'unchanged' ELSE 'changed'
            END AS status,
            (sum(qty) FILTER (after))::BIGINT AS total_qty,
            (sum(if(order_date <= '2024-06-30', qty, 0)) FILTER (after))::BIGINT AS history_qty
        FROM sides WHERE medicine_name IS NOT NULL GROUP BY ALL"""
    revised = queries.revised_orders_publish_job(spark, awkward_dir)
    assert_matches_sql(
        revised.drop("spike_orders", "forecast_year_qty"), expected_sql, awkward_dir
    )


@pytest.mark.parametrize("breaks", ["", "\r\n"], ids=["one line", "line breaks"])
def test_special_characters_round_trip_through_feature_csv(spark, tmp_path, breaks):
    # Synthetic edge-case names. NUL is excluded because Spark's CSV reader may drop it.
    characters = ',"\\ #\ta\ufeff\u2028\x85\U0001f600' + breaks
    names = [
        "".join(name)
        for length in (1, 2, 3)
        for name in itertools.product(characters, repeat=length)
    ]
    text_columns = "medicine_id", "medicine_name", "description", "rms_loc"
    export = [
        {
            "export_id": i,
            "order_date": "2024-01-01",
            "order_qty": str(i),
            **dict.fromkeys(text_columns, name),
        }
        for i, name in enumerate(names)
    ]
    history = queries.feature_csv_analysis_job(
        spark, write_tables(tmp_path, order_exports=export)
    )
    assert {(row.total_qty, row.medicine_name) for row in history.collect()} == set(
        enumerate(names)
    )
