SELECT coalesce(cluster_id, customer_id) AS person_id, count(*) AS buying_accounts,
       sum(orders)::BIGINT AS total_orders, sum(value)::DOUBLE AS lifetime_value,
       CASE WHEN sum(value) >= 10000 THEN 'PLATINUM' WHEN sum(value) >= 5000 THEN 'GOLD'
            WHEN sum(value) >= 1000 THEN 'SILVER' ELSE 'BRONZE' END AS clv_segment,
       CASE WHEN max(value) >= 10000 THEN 'PLATINUM' WHEN max(value) >= 5000 THEN 'GOLD'
            WHEN max(value) >= 1000 THEN 'SILVER' ELSE 'BRONZE' END AS best_account_segment
FROM (SELECT customer_id, count(*) AS orders, sum(total_amount) AS value FROM clean_orders GROUP BY 1)
LEFT JOIN account_clusters USING (customer_id)
GROUP BY 1
