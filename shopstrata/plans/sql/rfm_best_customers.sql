SELECT * FROM rfm_tile_scores ORDER BY rfm_score DESC, monetary DESC, customer_id LIMIT 10
