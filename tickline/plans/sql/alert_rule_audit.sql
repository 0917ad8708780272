-- Each distinct landed alert checked against the current rules.
SELECT kafka_topic, kafka_partition, kafka_offset, symbol, alert_type, current_price, threshold,
       rule_bound,
       CASE WHEN NOT has_rule THEN 'no_rule'
            WHEN alert_type IS NULL OR alert_type NOT IN ('HIGH_PRICE', 'LOW_PRICE') THEN 'other_type'
            WHEN threshold IS NULL OR rule_bound IS NULL OR threshold <> rule_bound THEN 'bound_mismatch'
            WHEN current_price IS NULL OR isnan(current_price)
                 OR (alert_type = 'HIGH_PRICE' AND NOT current_price > rule_bound)
                 OR (alert_type = 'LOW_PRICE' AND NOT current_price < rule_bound) THEN 'not_breached'
            ELSE 'consistent' END AS verdict
FROM (
  SELECT a.*, r.symbol IS NOT NULL AS has_rule,
         CASE WHEN a.alert_type = 'HIGH_PRICE' THEN r.high WHEN a.alert_type = 'LOW_PRICE' THEN r.low END AS rule_bound
  FROM (SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, symbol, alert_type, current_price, threshold
        FROM raw_alerts) a
  LEFT JOIN alert_rules r ON r.symbol = a.symbol
)
