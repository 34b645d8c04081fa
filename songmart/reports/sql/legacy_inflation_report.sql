SELECT year, count(*) AS sale_count, sum(amount) AS revenue,
    sum(copies)::DECIMAL(38, 0) AS legacy_rows,
    sum(copies::DECIMAL(36, 0) * amount) AS legacy_revenue, sum(copies) / count(*) AS inflation
FROM (${multiplied_sales})
GROUP BY year
