"""Incremental table updates with Structured Streaming.

Each job processes the data that has arrived since its checkpoint in bounded batches and then stops, so it can be
scheduled as often as needed. A stopped or failed job resumes without losing or duplicating rows.
"""
