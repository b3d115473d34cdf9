"""Deduplicate row versions and compute upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshery.functions.columns import SortKeys, quote_identifiers
from threshery.operators.joins import Lookup


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], recency: SortKeys
) -> DataFrame:
    """Return the row with the greatest ``recency`` for each key, treating null as oldest.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per
    input partition before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(
        F.struct(*quote_identifiers(value_cols)), F.struct(*recency)
    ).alias("_latest")
    latest_df = (
        df.groupBy(quote_identifiers(keys))
        .agg(latest)
        .select(*quote_identifiers(keys), "_latest.*")
    )
    return latest_df.select(quote_identifiers(df.columns))


def get_rows_to_upsert(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str], recency: SortKeys
) -> DataFrame:
    """Return the latest change for each key, if the key is new or its target row is older.

    Changes can be duplicated, reordered or split into batches without affecting the outcome. Only
    the key and recency columns of the target are read. If the changed keys are small enough to
    broadcast, only the matching target rows are shuffled.
    """
    recency_struct = F.struct(*recency).alias("_recency")
    changed_keys = Lookup.of(
        changes_df.select(quote_identifiers(keys)).distinct(), keys
    )
    matched_df = changed_keys.join(target_df, "left_semi").select(
        *quote_identifiers(keys), recency_struct
    )
    versions_df = changes_df.select("*", recency_struct).unionByName(
        matched_df.withColumn("_is_stored", F.lit(True)), allowMissingColumns=True
    )
    latest_df = get_latest_per_key(versions_df, keys, ["_recency", "_is_stored"])
    return latest_df.where("_is_stored IS NULL").select(
        quote_identifiers(changes_df.columns)
    )
