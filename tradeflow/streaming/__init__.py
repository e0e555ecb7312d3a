"""Structured Streaming jobs over landing areas, and their batch replay."""
