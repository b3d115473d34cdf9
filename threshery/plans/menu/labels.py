"""Consistency checks for nutrition labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshery.functions.numeric import Measure
from threshery.operators.audit import count_rule_violations
from threshery.plans.menu.nutrition import NUTRIENTS

# The Atwater factors, in kilocalories per gram.
KCAL_PER_GRAM = {"total_fat": 9, "protein": 4, "carbohydrates": 4}
# Label values are rounded, so calories may differ from the expected value by this amount plus 20%.
CALORIE_TOLERANCE = 20


def consistency_checks(menu: DataFrame) -> dict[str, Column]:
    """Return named predicates that are true for an inconsistent nutrition label."""
    amounts = {name: Measure.of(menu, name).double for name in NUTRIENTS}
    expected_calories = sum(
        amounts[name] * kcal for name, kcal in KCAL_PER_GRAM.items()
    )
    return {
        "negative_nutrient": F.least(*amounts.values()) < 0,
        "sugars_exceed_carbohydrates": amounts["sugars"] > amounts["carbohydrates"],
        "calories_do_not_add_up": (
            F.abs(amounts["calories"] - expected_calories)
            > CALORIE_TOLERANCE + expected_calories / 5
        ),
    }


def summarize_label_consistency(menu: DataFrame) -> DataFrame:
    """Count the labels that violate each consistency check."""
    return count_rule_violations(menu, consistency_checks(menu))
