"""Input datasets and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from threshery.runtime.files import join_path


def build_schema(column_types: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns from a mapping of names to types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Dataset:
    """An input table stored as the Parquet file or directory ``<data_dir>/<name>.parquet``."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return join_path(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


# The ten business columns of a harvest observation.
HARVEST_COLUMNS: dict[str, DataType] = {
    "crop": StringType(),
    "crop_year": IntegerType(),
    "season": StringType(),
    "state": StringType(),
    "area": DecimalType(15, 2),
    "production": LongType(),
    "annual_rainfall": DecimalType(10, 2),
    "fertilizer": DecimalType(15, 2),
    "pesticide": DecimalType(15, 2),
    "yield": DecimalType(15, 6),
}

# The sixteen columns of a menu item and its nutrition label.
MENU_COLUMNS: dict[str, DataType] = {
    "category": StringType(),
    "item": StringType(),
    "serving_size": StringType(),
    "calories": LongType(),
    "total_fat": DoubleType(),
    "protein": LongType(),
    "carbohydrates": LongType(),
    "sodium": LongType(),
    "sugars": LongType(),
    "saturated_fat": DoubleType(),
    "fiber": DoubleType(),
    "cholesterol": LongType(),
    "iron__dv": LongType(),
    "servings": LongType(),
    "caffeine_mgcup": StringType(),
    "vegetarian": BooleanType(),
}

# Raw CSV files awaiting ingestion, one row per line.
LINES_SCHEMA = build_schema(
    {"line_id": LongType(), "file_name": StringType(), "line": StringType()}
)

CROP_YIELD_RAW = Dataset(
    "crop_yield_raw",
    build_schema({"id": LongType(), **HARVEST_COLUMNS, "created_at": TimestampType()}),
)
CROP_DELIVERIES = Dataset(
    "crop_deliveries",
    build_schema(
        {"report_id": LongType(), **HARVEST_COLUMNS, "reported_at": TimestampType()}
    ),
)
CROP_REVIEWS = Dataset(
    "crop_reviews",
    build_schema(
        {
            "review_id": LongType(),
            "raw_id": LongType(),
            "verdict": StringType(),
            "corrected_yield": HARVEST_COLUMNS["yield"],
            "note": StringType(),
            "reviewed_at": TimestampType(),
        }
    ),
)
CROP_CSV_LINES = Dataset("crop_csv_lines", LINES_SCHEMA)
MENU_ITEMS = Dataset("menu_items", build_schema({"row_id": LongType(), **MENU_COLUMNS}))
MENU_CSV_LINES = Dataset("menu_csv_lines", LINES_SCHEMA)

DATASETS = (
    CROP_YIELD_RAW,
    CROP_DELIVERIES,
    CROP_REVIEWS,
    CROP_CSV_LINES,
    MENU_ITEMS,
    MENU_CSV_LINES,
)
