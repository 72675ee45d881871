-- The squared distances to all members of a segment add up to n * |p|^2 - 2 * p . sum + sum of squares.
WITH points AS (
    SELECT customer_id, customer_segment, log_r / std_r AS x, log_f / std_f AS y, log_m / std_m AS z
    FROM segmented_customers
), sums AS (
    SELECT customer_segment AS segment, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(z) AS sz,
           sum(x * x + y * y + z * z) AS squares
    FROM points
    GROUP BY customer_segment
), means AS (
    SELECT customer_segment,
           (SELECT (n * (x * x + y * y + z * z) - 2 * (x * sx + y * sy + z * sz) + squares) / nullif(n - 1, 0)
            FROM sums WHERE segment = customer_segment) AS a,
           (SELECT min((n * (x * x + y * y + z * z) - 2 * (x * sx + y * sy + z * sz) + squares) / n)
            FROM sums WHERE segment <> customer_segment) AS b
    FROM points
)
SELECT customer_segment, count(*) AS customers, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS mean_silhouette
FROM means
GROUP BY customer_segment
