SELECT *,
       ntile(5) OVER (PARTITION BY snapshot_date ORDER BY recency DESC, customer_id)::INT AS r_score,
       ntile(5) OVER (PARTITION BY snapshot_date ORDER BY frequency, customer_id)::INT AS f_score,
       ntile(5) OVER (PARTITION BY snapshot_date ORDER BY monetary, customer_id)::INT AS m_score
FROM (
    SELECT moment::DATE AS snapshot_date, customer_id,
           ((epoch_us(moment) - epoch_us(max(transaction_date))) // 86400000000)::INT AS recency,
           count(*) AS frequency, sum(order_value)::DECIMAL(20, 2) AS monetary
    FROM past_moments JOIN valid_orders ON transaction_date < moment
    WHERE kind = 'month'
    GROUP BY moment, customer_id
)
