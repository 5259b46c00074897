"""Generate medicine IDs for order data that has no catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialflow.operators.running import with_row_number

FIRST_MEDICINE_NUMBER = 1000


def build_medicine_dimension(entries_df: DataFrame) -> DataFrame:
    """Return one row per medicine, with IDs 'M-1000', 'M-1001', ... assigned in order of first appearance."""
    medicines_df = (
        entries_df.filter("medicine_name IS NOT NULL")
        .groupBy("medicine_name")
        .agg(
            F.min("entry_id").alias("first_entry_id"), F.count("*").alias("entry_count")
        )
    )
    medicine_id = F.expr(
        f"concat('M-', position + {FIRST_MEDICINE_NUMBER - 1}) AS medicine_id"
    )
    return with_row_number(medicines_df, [], ["first_entry_id"], "position").select(
        medicine_id, *medicines_df.columns
    )
