SELECT metric, tile_score, quantile_score, count(*) AS customers
FROM (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS metric,
           unnest([t.r_score, t.f_score, t.m_score]) AS tile_score,
           unnest([q.r_score, q.f_score, q.m_score]) AS quantile_score
    FROM rfm_tile_scores t
    FULL JOIN rfm_quantile_scores q USING (customer_id)
)
GROUP BY ALL
