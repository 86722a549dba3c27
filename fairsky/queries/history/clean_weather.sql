-- uses: weather_in_utc
SELECT ts, lat, lon, location_name,
       if(isfinite(precipitation_mm) AND precipitation_mm > -900, precipitation_mm, NULL) AS precipitation,
       if(isfinite(temperature_2m_c) AND temperature_2m_c > -900, temperature_2m_c, NULL) AS temperature,
       if(isfinite(windspeed_10m_ms) AND windspeed_10m_ms > -900, windspeed_10m_ms, NULL) AS wind,
       if(isfinite(humidity_2m_pct) AND humidity_2m_pct > -900, humidity_2m_pct, NULL) AS humidity,
       if(isfinite(solar_radiation_wm2) AND solar_radiation_wm2 > -900, solar_radiation_wm2, NULL) AS solar_radiation,
       if(isfinite(cloud_cover_pct) AND cloud_cover_pct > -900, cloud_cover_pct, NULL) AS cloud_cover
FROM weather_in_utc
