"""Structured Streaming jobs for the medallion layers and live monitoring of the arrival feed.

Each job takes a streaming DataFrame and an output folder and returns a configured writer to pass to
`onblock.streaming.runner.start`. A matching ``read_`` function returns the job's current output.
All jobs resume from their checkpoint after a shutdown or failure without losing or duplicating
rows.
"""
