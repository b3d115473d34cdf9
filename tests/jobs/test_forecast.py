import math
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_dataset_df, rows
from threshery.plans.crop.forecast import forecast_yield, run_forecast
from threshery.plans.crop.rules import get_measured_observations
from threshery.plans.outputs import read_report
from threshery.sources.datasets import CROP_YIELD_RAW

CROPS = {"Rye": 2, "Cane": 60, None: 5}
STATES = {"North": 0.5, "South": 1.5, "": 1}
EDGE_CASE_HOLDOUT_ROWS = [
    {"crop": "Unseen", "state": "Nowhere"},
    {
        "area": Decimal(0),
        "annual_rainfall": Decimal(-999),
        "fertilizer": Decimal("9e12"),
    },
    {"crop_year": 2**31 - 1},
]


@pytest.fixture
def harvests(spark):
    """Generate yields as the product of crop, state and rainfall effects and small lognormal noise."""
    rng, records = np.random.default_rng(11), []
    for crop, state, year, _ in product(CROPS, STATES, range(2005, 2021), range(3)):
        rainfall = int(rng.integers(400, 3000))
        yield_value = (
            CROPS[crop]
            * STATES[state]
            * math.sqrt(rainfall / 1000)
            * rng.lognormal(0, 0.02)
        )
        dimensions = {"crop": crop, "state": state, "crop_year": year}
        records.append(
            {
                **dimensions,
                "annual_rainfall": rainfall,
                "yield": Decimal(f"{yield_value:.6f}"),
            }
        )
    records += [
        {"crop_year": 2020, "yield": Decimal(5), **overrides}
        for overrides in EDGE_CASE_HOLDOUT_ROWS
    ]
    return make_dataset_df(
        spark, CROP_YIELD_RAW, [{"id": i, **row} for i, row in enumerate(records)]
    )


def test_holdout_predictions_are_accurate_without_target_leakage(harvests):
    train_df = harvests.where("crop_year <= 2016")
    holdout_df = harvests.where("crop_year > 2016")
    predictions = forecast_yield(train_df, holdout_df).orderBy("id").collect()
    assert len(predictions) == holdout_df.count()
    assert all(0 < row.predicted_yield < 1000 for row in predictions)
    for row in predictions[: -len(EDGE_CASE_HOLDOUT_ROWS)]:
        assert row.predicted_yield == pytest.approx(float(row["yield"]), rel=0.1)

    masked_predictions_df = forecast_yield(
        train_df, holdout_df.withColumn("yield", F.lit(1)).drop("production")
    )
    expected = {row.id: row.predicted_yield for row in predictions}
    assert dict(
        rows(masked_predictions_df.select("id", "predicted_yield"))
    ) == pytest.approx(expected)


def test_model_outperforms_crop_mean_baseline_on_holdout_years(
    spark, sample_dir, tmp_path
):
    predictions_df = run_forecast(spark, CROP_YIELD_RAW.path(sample_dir), str(tmp_path))
    errors_df = read_report(spark, str(tmp_path), "forecast_errors")

    measured_df = get_measured_observations(CROP_YIELD_RAW.read(spark, sample_dir))
    measured_pdf = measured_df.selectExpr(
        "id", "crop", "crop_year", "ln(yield) AS actual"
    ).toPandas()
    train_pdf = measured_pdf[measured_pdf.crop_year <= 2016]
    holdout_pdf = measured_pdf.merge(
        predictions_df.select("id", "predicted_yield").toPandas()
    )
    baseline = holdout_pdf.crop.map(train_pdf.groupby("crop").actual.mean()).fillna(
        train_pdf.actual.mean()
    )
    baseline_mae = (baseline - holdout_pdf.actual).abs().mean()
    model_mae = (np.log(holdout_pdf.predicted_yield) - holdout_pdf.actual).abs().mean()
    assert model_mae <= 0.9 * baseline_mae
    assert errors_df.first() == pytest.approx(
        (len(holdout_pdf), model_mae, baseline_mae)
    )
