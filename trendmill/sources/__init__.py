"""Data sources: the video API, databases, table folders and saved documents."""
