"""Models trained on the video tables: categories, chart survival, views and segments."""
