"""Structured Streaming jobs that incrementally update warehouse tables.

Each run processes the files that arrived since the previous run and then exits, so it can be
scheduled as often as needed. No job uses a watermark because bookings can arrive months late and
must still be included.
"""
