"""Reports on charts, regions, channels, categories and tags."""
