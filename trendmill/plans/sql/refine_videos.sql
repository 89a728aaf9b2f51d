FROM {{merged_videos landing_videos}}
