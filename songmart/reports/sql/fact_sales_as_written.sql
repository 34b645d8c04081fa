SELECT invoice_line_id, amount AS total, copies::DECIMAL(38, 0) AS copies FROM (${multiplied_sales})
