"""Structured Streaming jobs.

Each job is a class that runs continuously or until it has processed a backlog. Its ``stream_*``
function replays a directory of captured topics from the earliest offsets and returns the job's
output table.
"""
