FROM {{winning_videos bronze_videos}}
