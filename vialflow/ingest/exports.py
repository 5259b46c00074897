"""Cast a text export of orders to typed columns and report the values changed or lost by casting."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialflow.functions.numbers import total
from vialflow.functions.parsing import matches_date_pattern, parse_date, parse_number
from vialflow.schema import (
    DATE_COLUMNS,
    EXPORT_COLUMNS,
    NUMBER_COLUMNS,
    RECORD_FIELDS,
    present_columns,
    require_columns,
)

STRICT_DATE_COLUMNS = ("order_date", "expiry_date")


class InvalidDatesError(ValueError):
    """Raised when a strict load encounters an invalid date."""


def cast_value(column: str, text: Column) -> Column:
    """Parse ``text`` as the type of record column ``column``, returning null if it is invalid."""
    if column in NUMBER_COLUMNS:
        return parse_number(text)
    return parse_date(text) if column in DATE_COLUMNS else text


def cast_export(export: DataFrame) -> DataFrame:
    """Cast numeric columns to doubles and date columns to dates. Invalid values become null; no rows are dropped."""
    columns = present_columns(export, NUMBER_COLUMNS + DATE_COLUMNS)
    return export.withColumns(
        {name: cast_value(name, F.col(name).cast("string")) for name in columns}
    )


def to_order_schema(export: DataFrame, received_on: date) -> DataFrame:
    """Convert ``export`` to the order book schema, rounding numbers to integers with half-even rounding.

    ``received_at`` comes from the export's column of that name, falling back to the order date and then to
    ``received_on``.
    """
    require_columns(export, EXPORT_COLUMNS, "the order book")
    record_columns = (
        (
            F.rint(column).try_cast(data_type).alias(column)
            if column in NUMBER_COLUMNS
            else column
        )
        for column, _, data_type in RECORD_FIELDS
    )
    timestamps = [
        *map(F.col, present_columns(export, ("received_at", "order_date"))),
        F.lit(received_on),
    ]
    received_at = F.coalesce(
        *(timestamp.try_cast("timestamp_ntz") for timestamp in timestamps)
    ).alias("received_at")
    return cast_export(export).select(
        F.col("export_id").alias("row_id"), *record_columns, received_at
    )


def import_changes(export: DataFrame) -> DataFrame:
    """Count the values ``to_order_schema`` changes, by column and change: 'rounded', 'too_large' or 'unreadable'."""

    def classify_change(column: str, data_type: str) -> Column:
        text = F.trim(F.col(column).cast("string"))
        value = cast_value(column, text)
        change = F.when(value.isNull(), F.when(text != "", "unreadable"))
        if column in NUMBER_COLUMNS:
            rounded = F.rint(value)
            change = change.when(
                rounded.try_cast(data_type).isNull(), "too_large"
            ).when(rounded != value, "rounded")
        return change.alias(column)

    changes = [
        classify_change(column, data_type)
        for column, _, data_type in RECORD_FIELDS
        if data_type != "string"
    ]
    changed_values = export.unpivot([], changes, "column_name", "change").dropna()
    return changed_values.groupBy("column_name", "change").agg(
        F.count("*").alias("value_count")
    )


def build_parse_report(export: DataFrame) -> DataFrame:
    """Count missing, parsed and invalid values per numeric or date column, with the most frequent invalid value."""
    columns = NUMBER_COLUMNS + DATE_COLUMNS

    def classify_value(column: str) -> Column:
        text = F.trim(column)
        is_blank = F.coalesce(text == "", F.lit(True))
        bad_value = F.when(~is_blank & cast_value(column, text).isNull(), text)
        return F.struct(
            F.lit(column).alias("column_name"),
            is_blank.alias("blank"),
            bad_value.alias("bad"),
        )

    grouped = export.select(F.inline(F.array(*map(classify_value, columns)))).groupBy(
        "column_name", "blank", "bad"
    )
    column_names_df = export.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    is_bad = F.col("bad").isNotNull()
    return (
        grouped.count()
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("count", F.col("blank")).alias("missing_count"),
            total("count", ~F.col("blank") & ~is_bad).alias("parsed_count"),
            total("count", is_bad).alias("bad_count"),
            F.min_by("bad", F.when(is_bad, F.struct(-F.col("count"), "bad"))).alias(
                "commonest_bad_value"
            ),
        )
    )


def find_invalid_dates(export: DataFrame) -> DataFrame:
    """Return one row per non-blank, invalid order or expiry date, with the reason."""
    text = F.col("raw_value")
    reason = F.when(matches_date_pattern(text), "no_such_date").otherwise("bad_format")
    return (
        export.unpivot(
            "export_id", list(STRICT_DATE_COLUMNS), "column_name", "raw_value"
        )
        .filter((F.trim(text) != "") & parse_date(text).isNull())
        .withColumn("reason", reason)
    )


def require_valid_dates(export: DataFrame) -> None:
    """Raise ``InvalidDatesError`` with the first invalid value if ``find_invalid_dates`` returns any rows."""
    require_columns(export, ("export_id", *STRICT_DATE_COLUMNS), "a strict load")
    invalid_count, first_invalid = (
        find_invalid_dates(export).agg(F.count("*"), F.min(F.struct("*"))).first()
    )
    if invalid_count:
        raise InvalidDatesError(
            f"{invalid_count} date value(s) are not valid yyyy-MM-dd; the first is {first_invalid.raw_value!r} "
            f"in {first_invalid.column_name} of export_id {first_invalid.export_id} ({first_invalid.reason})"
        )
