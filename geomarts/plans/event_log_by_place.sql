-- DuckDB reference query over view geo_events: the index of the log by place.
SELECT CASE WHEN lon IS NOT NULL THEN CAST(floor(lat / 0.125) AS BIGINT) END AS cell_lat,
       CASE WHEN lat IS NOT NULL THEN CAST(floor(lon / 0.125) AS BIGINT) END AS cell_lon,
       count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM geo_events GROUP BY 1, 2
