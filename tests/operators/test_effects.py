import numpy as np
import pandas as pd
import pytest

from threshery.operators.effects import fit_effects


@pytest.mark.parametrize("factors", [["kind", "place", "year"], ["place"]])
def test_highest_cardinality_factor_is_exempt_from_level_limit(
    spark, monkeypatch, factors
):
    monkeypatch.setattr("threshery.operators.effects.MOST_LEVELS", 10)
    df = spark.range(1500).selectExpr(
        "id % 4 AS kind",
        "pmod(hash(id), 300) AS place",
        "id % 3 AS year",
        "id % 4 + sin(pmod(hash(id), 300)) + cos(id) AS y",
    )
    data = df.toPandas()
    design = pd.get_dummies(data[factors].astype(str), prefix_sep="=").assign(
        intercept=True
    )
    x = design.to_numpy(float)
    penalty = np.diag(design.columns != "intercept")
    ridge_coefs = pd.Series(
        np.linalg.solve(x.T @ x + penalty, x.T @ data.y), design.columns
    )
    unexplained_share = ((data.y - x @ ridge_coefs) ** 2).mean() / data.y.var(ddof=0)

    fit = fit_effects(df, "y", factors)
    effects = {f"{row.factor}={row.level}": row.effect for row in fit.levels.collect()}
    assert effects | {"intercept": fit.intercept} == pytest.approx(
        ridge_coefs.to_dict(), abs=5e-4
    )
    assert fit.explained_share == pytest.approx(1 - unexplained_share, abs=1e-6)
