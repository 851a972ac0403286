-- Every distinct raw measure text with its parsed value.
SELECT raw, {{measure:raw}} AS value FROM (
  SELECT cost AS raw FROM spot_logs UNION SELECT impressions FROM spot_logs
  UNION SELECT responses FROM spot_logs UNION SELECT sale FROM spot_logs
  UNION SELECT action_revenue FROM spot_logs)
