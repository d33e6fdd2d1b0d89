-- Share of each sensor's stored minutes with a value, channel by channel.
SELECT sn, count(*)::BIGINT AS n_rows,
       count(pm25) / count(*) AS pm25_share, count(pm10) / count(*) AS pm10_share, count(pm1) / count(*) AS pm1_share,
       count(o3) / count(*) AS o3_share, count(co) / count(*) AS co_share, count(no2) / count(*) AS no2_share,
       count("no") / count(*) AS no_share, count(rh) / count(*) AS rh_share, count("temp") / count(*) AS temp_share
FROM sensor_minutes GROUP BY sn
