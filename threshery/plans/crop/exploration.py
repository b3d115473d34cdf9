"""Summaries and rankings of the clean observations."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.functions.numeric import Measure, count_rows, round_half_even
from threshery.operators import profile
from threshery.operators.correlation import corr_with_target
from threshery.operators.grouped import (
    order_by_score_desc,
    top_k_groups,
    add_axis_position,
    seasonal_summary,
)
from threshery.operators.ordering import first_rows, last_rows
from threshery.plans.crop.rules import BUSINESS_COLUMNS, NUMERIC_COLUMNS
from threshery.runtime.concurrency import run_concurrently

DETAILED_STATISTICS = ["mean", "median", "sd", "min", "max", "q25", "q75"]
DISTINCT_COUNT_COLUMNS = {
    "unique_crops": "crop",
    "unique_states": "state",
    "unique_seasons": "season",
}


class Rankings(NamedTuple):
    """Season, state and crop rankings, with ``position`` assigned by descending mean yield."""

    seasonal_summary: DataFrame
    top_states: DataFrame
    top_crops: DataFrame


def dataset_info(clean: DataFrame) -> DataFrame:
    """Return the dataset's shape, distinct counts (null counts as a value) and year range."""
    return profile.cardinalities(
        clean.select(BUSINESS_COLUMNS), DISTINCT_COUNT_COLUMNS, "crop_year"
    )


def head_and_tail(clean: DataFrame, order_by: list[str], n: int = 6) -> DataFrame:
    """Return the first and last ``n`` rows, labelled ``head`` or ``tail`` in ``section``."""
    head = first_rows(clean, n, order_by).select(F.lit("head").alias("section"), "*")
    tail = last_rows(clean, n, order_by).select(F.lit("tail").alias("section"), "*")
    return head.unionByName(tail).select(
        "section", "position", *order_by, *BUSINESS_COLUMNS
    )


def detailed_statistics(clean: DataFrame) -> DataFrame:
    """Return seven rounded summary statistics per numeric column as a single wide row."""
    return profile.wide_stats(clean, NUMERIC_COLUMNS, DETAILED_STATISTICS)


def top_crops(clean: DataFrame, min_count: int = 50, k: int = 15) -> DataFrame:
    """Return bar chart data for the highest-yielding crops."""
    return _build_bar_chart(clean, "crop", min_count, k)


def top_states(clean: DataFrame, min_count: int = 100, k: int = 15) -> DataFrame:
    """Return bar chart data for the highest-yielding states."""
    return _build_bar_chart(clean, "state", min_count, k)


def seasons_detailed(clean: DataFrame, quantiles: DataFrame | None = None) -> DataFrame:
    """Return yield statistics per season, ordered by descending mean yield."""
    return seasonal_summary(clean, "season", "yield", quantiles)


def top_states_detailed(
    clean: DataFrame, min_count: int = 50, k: int = 10
) -> DataFrame:
    """Return the highest-yielding states with their total production and area."""
    return _rank_by_mean_yield(clean, "state", _total_aggregates(clean), min_count, k)


def top_crops_detailed(clean: DataFrame, min_count: int = 50, k: int = 10) -> DataFrame:
    """Return the highest-yielding crops with total production, total area and mean rainfall."""
    rainfall_agg = {"avg_rainfall": Measure.of(clean, "annual_rainfall").mean()}
    return _rank_by_mean_yield(
        clean, "crop", {**_total_aggregates(clean), **rainfall_agg}, min_count, k
    )


RANKING_REPORTS = {
    "seasonal_summary": seasons_detailed,
    "top_states": top_states_detailed,
    "top_crops": top_crops_detailed,
}


def eda_summary(clean: DataFrame) -> DataFrame:
    """Return the exploratory analysis results as a single nested row."""
    steps = [
        partial(profile.six_number_summary, clean, ["yield"]),
        partial(corr_with_target, clean, "yield", NUMERIC_COLUMNS, digits=None),
        *[partial(build_ranking, clean) for build_ranking in RANKING_REPORTS.values()],
    ]
    yield_stats, *rankings = run_concurrently(clean.sparkSession, steps)
    named_rankings = zip(
        ["correlation_with_yield", *RANKING_REPORTS], rankings, strict=True
    )
    info = dataset_info(clean).drop("unique_seasons", "first_year", "last_year")
    return info.select(
        F.struct("*").alias("dataset_info"),
        yield_stats.drop("variable")
        .select(F.struct("*"))
        .scalar()
        .alias("yield_statistics"),
        *[
            _collect_ranking_array(ranking).alias(name)
            for name, ranking in named_rankings
        ],
    )


def key_findings(clean: DataFrame, rankings: Rankings) -> DataFrame:
    """Return one row: the record count, rounded mean/min/max yield and each ranking's top entry."""

    def get_top_entry(ranking: DataFrame, key: str) -> Column:
        return ranking.where("position = 1").select(key).scalar().alias(f"top_{key}")

    yield_measure = Measure.of(clean, "yield")
    statistics = clean.agg(
        count_rows(clean).alias("total_records"),
        round_half_even(yield_measure.exact_mean(), 2).alias("avg_yield"),
        round_half_even(yield_measure.min(), 2).alias("min_yield"),
        round_half_even(yield_measure.max(), 2).alias("max_yield"),
    )
    return statistics.select(
        "*",
        get_top_entry(rankings.seasonal_summary, "season"),
        get_top_entry(rankings.top_states, "state"),
        get_top_entry(rankings.top_crops, "crop"),
    )


def _rank_by_mean_yield(
    clean: DataFrame,
    key: str,
    extra_aggregates: dict[str, Column],
    min_count: int,
    k: int,
) -> DataFrame:
    aggregates = {"avg_yield": Measure.of(clean, "yield").mean(), **extra_aggregates}
    return top_k_groups(
        clean, key, aggregates, order_by_score_desc("avg_yield", key), k, min_count
    )


def _build_bar_chart(clean: DataFrame, key: str, min_count: int, k: int) -> DataFrame:
    bars = add_axis_position(
        _rank_by_mean_yield(clean, key, {}, min_count, k), key, by="avg_yield"
    )
    return bars.select("position", key, "avg_yield", "count", "axis_position")


def _total_aggregates(clean: DataFrame) -> dict[str, Column]:
    return {
        f"total_{name}": F.coalesce(
            Measure.of(clean, name).total().cast("double"), F.lit(0.0)
        )
        for name in ("production", "area")
    }


def _collect_ranking_array(ranking: DataFrame) -> Column:
    """Collect a ranking into an array of structs ordered by ``position``, omitting that column."""
    entry = F.struct(ranking.drop("position").columns).alias("entry")
    sorted_entries = F.sort_array(F.collect_list(F.struct("position", entry)))
    return ranking.agg(sorted_entries["entry"]).scalar()
