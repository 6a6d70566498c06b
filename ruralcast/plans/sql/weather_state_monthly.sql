-- Mean station readings per state and month over distinct rows.
WITH rows AS (
    SELECT DISTINCT * FROM weather_monthly
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(measured_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                   THEN CAST(try_strptime(measured_on, '%d/%m/%Y') AS DATE) END AS d
    FROM rows
)
SELECT state, CAST(date_trunc('month', d) AS DATE) AS Date_event,
       avg(rain_days) AS Days_rainfall, avg(rain_total_mm) AS Total_rainfall, avg(pressure_hpa) AS Atmospheric_pressure,
       avg(temp_mean_c) AS Temperature, CAST(count(DISTINCT station_id) AS BIGINT) AS n_stations
FROM dated WHERE d IS NOT NULL GROUP BY ALL
