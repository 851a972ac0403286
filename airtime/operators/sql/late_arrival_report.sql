-- Per tenant: dated spots arriving more than 14 days after their air date.
SELECT client_id, COUNT(*) AS dated_spots, count_if(lag > 14) AS late_spots,
  MAX(lag) AS max_lag_days, CAST(SUM(CASE WHEN lag > 14 THEN spend ELSE 0 END) AS DOUBLE) AS late_spend,
  count_if(lag > 14) / COUNT(*) AS late_share
FROM (SELECT client_id, spend,
        CAST(floor(epoch(ingested_at) / 86400) - (air_date - DATE '1970-01-01') AS INT) AS lag
      FROM spots WHERE air_date IS NOT NULL)
GROUP BY client_id
