-- The three metrics of every customer id with an order.
SELECT customer_id,
       (1 + (max(epoch_us(max(transaction_date))) OVER () - epoch_us(max(transaction_date))) // 86400000000)::INT
       AS recency,
       count(*) AS frequency,
       sum(order_value)::DECIMAL(20, 2) AS monetary
FROM valid_orders
GROUP BY customer_id
