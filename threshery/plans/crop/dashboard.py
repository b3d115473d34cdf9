"""Dashboard drill-down table: a cube over the business key columns."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshery.functions.columns import array_literal
from threshery.operators.grouped import subtotals_with_median
from threshery.plans.crop.rules import BUSINESS_KEY, get_clean_observations
from threshery.runtime.files import join_path
from threshery.sources.datasets import CROP_YIELD_RAW
from threshery.sources.tables import read_table, replace_table

CUBE_TABLE = "dashboard"

_GROUPING_SETS = [
    keys for n in range(len(BUSINESS_KEY) + 1) for keys in combinations(BUSINESS_KEY, n)
]


def run_dashboard(spark: SparkSession, raw_table: str, output_dir: str) -> DataFrame:
    """Aggregate clean yield, production and area for every grouping set; write and return the cube.

    The table is partitioned by ``level`` (e.g. ``crop+state`` or ``total``), so a dashboard reads
    only the partition it displays.
    """
    clean = get_clean_observations(read_table(spark, raw_table, CROP_YIELD_RAW.schema))
    # Integer values also sum exactly as doubles, and several times faster than as decimals.
    measures = clean.selectExpr(
        *BUSINESS_KEY,
        "double(yield) AS yield",
        "double(production) AS production",
        "double(area * 100) AS hundredths",
    )
    aggregates = {
        "avg_yield": F.avg("yield"),
        "total_production": F.expr("coalesce(sum(production), 0)"),
        "total_area": F.expr("coalesce(sum(hundredths), 0) / 100"),
    }
    level_names = array_literal(
        ["+".join(level) or "total" for level in _GROUPING_SETS], "string"
    )
    cube = subtotals_with_median(
        measures, _GROUPING_SETS, aggregates, "yield", widest="state"
    ).select(
        level_names[F.col("_grouping")].alias("level"),
        *BUSINESS_KEY,
        *("count", "avg_yield", "median_yield", "total_production", "total_area"),
    )
    return replace_table(cube, join_path(output_dir, CUBE_TABLE), partition_by="level")
