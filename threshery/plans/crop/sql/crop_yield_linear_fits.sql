SELECT predictor, count(x) AS n,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM unnest(['area', 'annual_rainfall', 'fertilizer']) AS predictors (predictor)
LEFT JOIN points USING (predictor)
GROUP BY predictor
