WITH RECURSIVE contacts AS (
    SELECT * FROM (SELECT customer_id, email, phone FROM clean_customers) UNPIVOT (value FOR field IN (email, phone))
    WHERE value <> ''
    QUALIFY count(*) OVER (PARTITION BY field, value) <= 10
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM contacts a JOIN contacts b USING (field, value)
), reached (customer_id, member) AS (
    SELECT customer_id, customer_id FROM clean_customers
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = member
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
