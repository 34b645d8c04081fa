WITH large AS (SELECT DISTINCT table_name, row_key FROM stored_large_dims),
small AS (SELECT DISTINCT table_name, row_key FROM stored_small_dims),
judged AS (
    SELECT f.*, [date_id, time_id, employee_id, address_id] AS given,
        [d.row_key, m.row_key, e.row_key, a.row_key] AS found,
        CASE WHEN count(*) OVER (PARTITION BY sales_id) > 1 THEN 'key_conflict'
            WHEN c.row_key IS NULL THEN 'no_customer'
            WHEN t.row_key IS NULL THEN 'no_track'
            WHEN list_count(found) < list_count(given) THEN 'unlinked'
            ELSE 'kept' END AS outcome,
        if(outcome = 'unlinked', found, given) AS links
    FROM (SELECT DISTINCT * FROM stored_fact_sales) f
    LEFT JOIN (FROM large WHERE table_name = 'dim_customers') c ON c.row_key = customer_id
    LEFT JOIN (FROM large WHERE table_name = 'dim_tracks') t ON t.row_key = track_id
    LEFT JOIN (FROM large WHERE table_name = 'dim_time') m ON m.row_key = time_id
    LEFT JOIN (FROM small WHERE table_name = 'dim_date') d ON d.row_key = date_id
    LEFT JOIN (FROM small WHERE table_name = 'dim_employees') e ON e.row_key = employee_id
    LEFT JOIN (FROM small WHERE table_name = 'dim_addresses') a ON a.row_key = address_id
)
SELECT sales_id, quantity, unit_price, total, links[1] AS date_id, links[2] AS time_id, customer_id,
    links[3] AS employee_id, links[4] AS address_id, track_id, outcome
FROM judged
