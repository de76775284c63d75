WITH a AS (
  SELECT item_id, item_code, item_name, item_category, created_at,
         date_diff('day', created_at::DATE, DATE '2026-01-01')::INTEGER AS inventory_age_days
  FROM inventory_items
)
SELECT *, (ntile(4) OVER (ORDER BY inventory_age_days DESC NULLS LAST, item_id))::INTEGER AS aging_quartile,
       CASE WHEN inventory_age_days > 730 THEN 'Aged > 2 Years' WHEN inventory_age_days > 365 THEN 'Aged 1-2 Years'
            WHEN inventory_age_days > 180 THEN 'Aged 6-12 Months' ELSE 'Recent (< 6 Months)' END AS aging_category
FROM a
