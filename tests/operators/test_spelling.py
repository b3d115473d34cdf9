from tests.helpers import assert_same_rows, make_column_df, rows, table
from threshery.operators.spelling import normalize_spellings, find_spelling_variants


def test_variants_map_to_most_frequent_spelling(spark):
    df = make_column_df(spark, ["Rye", "rye", "rye", "RYE\t", "Oat", None], "string")
    expected = [
        ("x", "Rye", 1, "rye"),
        ("x", "rye", 2, "rye"),
        ("x", "RYE\t", 1, "rye"),
    ]
    assert_same_rows(rows(find_spelling_variants(df, ["x"])), expected)


def test_spellings_are_normalized_independently_per_column(spark):
    df = table(
        spark, [("wet", "wet"), ("Wet", "wet"), (None, "Wet")], "a string, b string"
    )
    assert_same_rows(
        rows(normalize_spellings(df, ["a", "b"])),
        [("Wet", "wet"), ("Wet", "wet"), (None, "wet")],
    )
