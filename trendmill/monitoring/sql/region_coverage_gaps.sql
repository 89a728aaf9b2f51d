WITH covered AS (
    SELECT DISTINCT feed, region, time_bucket(INTERVAL 6 HOURS, ingestion_timestamp) AS slot
    FROM {{bronze_rows}}
),
expected AS (
    SELECT feed, region,
        unnest(generate_series(min(slot), (SELECT max(slot) FROM covered), INTERVAL 6 HOURS)) AS slot
    FROM covered
    GROUP BY feed, region
),
missed AS (
    SELECT *, slot - INTERVAL 6 HOURS * row_number() OVER (PARTITION BY feed, region ORDER BY slot)
        AS stretch
    FROM expected ANTI JOIN covered USING (feed, region, slot)
)
SELECT feed, region, min(slot) AS gap_start, max(slot) + INTERVAL 6 HOURS AS gap_end,
    count(*) AS missed_slots, max(slot) = (SELECT max(slot) FROM covered) AS ongoing
FROM missed
GROUP BY feed, region, stretch
