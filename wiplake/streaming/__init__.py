"""Structured Streaming jobs over landed tables read as streams of appended files."""
