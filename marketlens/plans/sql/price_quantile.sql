SELECT quantile_cont(CAST(price AS DOUBLE), 0.99) AS price_cap FROM c_lines
