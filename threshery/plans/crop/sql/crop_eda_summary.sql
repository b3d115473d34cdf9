WITH ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY dimension ORDER BY score DESC NULLS LAST, name NULLS LAST
        ) AS position
    FROM name_summaries
    WHERE dimension = 'season' OR count >= 50
    QUALIFY dimension = 'season' OR position <= 10
)
SELECT
    struct_pack(
        total_records := count(*),
        total_columns := 10,
        unique_crops := count(DISTINCT [crop]),
        unique_states := count(DISTINCT [state]),
        year_range := if(
            bool_and(crop_year IS NOT NULL), min(crop_year) || ' to ' || max(crop_year), 'NA to NA'
        )
    ) AS dataset_info,
    struct_pack(
        min := min(yield)::DOUBLE,
        q25 := quantile_cont(yield::DOUBLE, 0.25),
        median := median(yield::DOUBLE),
        mean := avg(yield),
        q75 := quantile_cont(yield::DOUBLE, 0.75),
        max := max(yield)::DOUBLE,
        missing := count(*) - count(yield)
    ) AS yield_statistics,
    (
        SELECT list(
            struct_pack(variable, r) ORDER BY round(abs(r), 12) DESC NULLS LAST, variable_order
        )
        FROM yield_correlations
    ) AS correlation_with_yield,
    (
        SELECT coalesce(list(
            struct_pack(
                season := name, count, avg_yield, median_yield, sd_yield, min_yield, max_yield
            ) ORDER BY position
        ), [])
        FROM ranked
        WHERE dimension = 'season'
    ) AS seasonal_summary,
    (
        SELECT coalesce(list(
            struct_pack(state := name, count, avg_yield, total_production, total_area)
            ORDER BY position
        ), [])
        FROM ranked
        WHERE dimension = 'state'
    ) AS top_states,
    (
        SELECT coalesce(list(
            struct_pack(crop := name, count, avg_yield, total_production, total_area, avg_rainfall)
            ORDER BY position
        ), [])
        FROM ranked
        WHERE dimension = 'crop'
    ) AS top_crops
FROM clean
