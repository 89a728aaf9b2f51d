FROM {{merged_categories landing_categories}}
