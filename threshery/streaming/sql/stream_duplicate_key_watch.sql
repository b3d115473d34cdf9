SELECT crop, crop_year, season, state, count(*) AS reports,
    min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at
FROM reports
GROUP BY ALL
HAVING count(*) >= 2
