SELECT supplier_id, supplier_code, supplier_name, country, quality_rating,
       (dense_rank() OVER (ORDER BY quality_rating DESC NULLS LAST))::INTEGER AS quality_rank
FROM suppliers WHERE is_active = 1
