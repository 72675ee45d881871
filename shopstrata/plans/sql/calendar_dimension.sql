SELECT calendar_date, year(calendar_date)::INT AS year_number, month(calendar_date)::INT AS month_number,
       date_trunc('month', calendar_date)::DATE AS month_start, strftime(calendar_date, '%Y-%m') AS month_label,
       (calendar_date - INTERVAL 1 MONTH)::DATE AS previous_month_date,
       calendar_date IN (SELECT order_day FROM valid_orders) AS has_orders
FROM (
    SELECT unnest(generate_series(make_date(year(min(order_day)), 1, 1), make_date(year(max(order_day)), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS calendar_date
    FROM valid_orders
)
