SELECT obs_date, lat, lon,
       if(isfinite(prectotcorr) AND prectotcorr > -900, prectotcorr, NULL) AS prectotcorr,
       if(isfinite(t2m) AND t2m > -900, t2m, NULL) AS t2m,
       if(isfinite(ws10m) AND ws10m > -900, ws10m, NULL) AS ws10m
FROM grid_daily
