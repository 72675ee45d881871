SELECT view_name, avg(recency) AS avg_recency_days, avg(frequency) AS avg_frequency,
       avg(monetary)::DOUBLE AS avg_customer_spend,
       CASE WHEN (SELECT sum(monetary) FROM scorable_customers) <> 0
            THEN sum(monetary)::DOUBLE / (SELECT sum(monetary) FROM scorable_customers) ELSE 0 END AS revenue_share,
       CASE WHEN (SELECT count(*) FROM scorable_customers) <> 0
            THEN nullif(count(customer_id), 0) / (SELECT count(*) FROM scorable_customers) ELSE 0 END AS customer_share
FROM report_filters v
LEFT JOIN segmented_customers c
  ON (v.country IS NULL OR v.country = c.country)
 AND (v.customer_segment IS NULL OR v.customer_segment = c.customer_segment)
GROUP BY view_name
