SELECT row_number() OVER (ORDER BY address, postal_code, city, state) AS address_id,
    split_part(address, ' ', 1) AS street, postal_code, city, state
FROM (SELECT DISTINCT address, postal_code, city, state FROM employees WHERE address IS NOT NULL)
