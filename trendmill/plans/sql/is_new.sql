-- Whether a row of the named table is beyond its mark; all are if it has none.
{{mark {{it}}}} IS NULL OR created_at > {{mark {{it}}}}
