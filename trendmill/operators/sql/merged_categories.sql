-- Silver categories after one merge of all rows of a table.
WITH winners AS {{winning_categories {{it}}}}
FROM silver_categories ANTI JOIN winners USING (category_id)
UNION ALL
FROM winners
