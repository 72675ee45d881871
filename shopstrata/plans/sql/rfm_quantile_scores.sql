WITH placed AS (
    SELECT customer_id, recency, frequency, monetary,
           (SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) FROM scorable_customers) AS edges,
           greatest(count(*) OVER () - 1, 1) AS span,
           row_number() OVER (ORDER BY frequency, customer_id) AS f_place,
           row_number() OVER (ORDER BY monetary, customer_id) AS m_place
    FROM scorable_customers
), scored AS (
    SELECT customer_id, recency, frequency, monetary,
           (5 - len([edge FOR edge IN edges IF recency > round(edge, 6)]))::INT AS r_score,
           greatest(1, ceil(5 * (f_place - 1) / span))::INT AS f_score,
           greatest(1, ceil(5 * (m_place - 1) / span))::INT AS m_score
    FROM placed
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_cell, r_score + f_score + m_score AS rfm_score FROM scored
