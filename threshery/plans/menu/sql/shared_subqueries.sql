-- Subqueries that every statement in this folder may use.
WITH ratios AS (
    SELECT *,
        nullif(protein::DOUBLE / calories * 100, 'nan'::DOUBLE) AS protein_per_100cal,
        nullif(total_fat / protein, 'nan'::DOUBLE) AS fat_protein_ratio
    FROM menu_items
),
-- Variables 1 to 6 are the nutrients, 12 and 13 the ratios.
variable_names AS (
    SELECT unnest(range(1, 14)) AS variable,
        unnest(['calories', 'total_fat', 'protein', 'carbohydrates', 'sodium', 'sugars',
            'saturated_fat', 'fiber', 'cholesterol', 'iron__dv', 'servings',
            'protein_per_100cal', 'fat_protein_ratio']) AS column_name
),
-- One row per menu row and variable.
variables AS (
    SELECT * REPLACE (if(isfinite(value), value, NULL) AS value)
    FROM (
        SELECT row_id, item,
            unnest(range(1, 14)) AS variable,
            unnest([calories, total_fat, protein, carbohydrates, sodium, sugars,
                saturated_fat, fiber, cholesterol, iron__dv, servings,
                protein_per_100cal, fat_protein_ratio]) AS value
        FROM ratios
    )
    JOIN variable_names USING (variable)
),
binned AS (
    SELECT *,
        if(min(value) OVER own = max(value) OVER own, value - 0.5, min(value) OVER own) AS low,
        coalesce(nullif(max(value) OVER own - min(value) OVER own, 0), 1) AS span,
        least(floor(30 * (value - low) / span), 29)::INTEGER AS bin
    FROM variables
    WHERE variable <= 11 AND value IS NOT NULL
    WINDOW own AS (PARTITION BY variable)
),
nutrients AS (
    SELECT *,
        quantile_cont(value, 0.25) OVER own AS q1,
        quantile_cont(value, 0.75) OVER own AS q3,
        value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_flier,
        (value - avg(value) OVER own) / nullif(stddev_pop(value) OVER own, 0) AS z,
        (round(abs(z), 11) > 3) IS TRUE AS is_z_outlier
    FROM variables
    WHERE variable <= 6
    WINDOW own AS (PARTITION BY variable)
),
csv_lines AS (
    SELECT *,
        [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM menu_csv_lines
),
csv_records AS (
    SELECT line_id, file_name,
        [
            if(field IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'null', 'NULL', 'None'),
                NULL, field)
            FOR field IN fields
        ] AS texts,
        [
            try_cast(regexp_extract(field, '^ *([+-]?\d+) *$', 1) AS BIGINT) FOR field IN fields
        ] AS integers,
        [
            if(isfinite(number), number, NULL) FOR number IN [
                try_cast(regexp_extract(field, '^ *([-+.eE\d]+) *$', 1) AS DOUBLE)
                FOR field IN fields
            ]
        ] AS doubles,
        [map {'true': true, 'false': false}[lower(field)] FOR field IN fields] AS booleans
    FROM csv_lines
    QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)
        AND trim(line, e' \t') <> '' AND len(fields) <= 16
)
