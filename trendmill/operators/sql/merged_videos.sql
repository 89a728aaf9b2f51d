-- Silver videos after one merge of all rows of a table.
WITH winners AS {{winning_videos {{it}}}}
FROM silver_videos ANTI JOIN winners USING (song_id)
UNION ALL
FROM winners
