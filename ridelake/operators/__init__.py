"""Reusable DataFrame operators: ranking with explicit tie rules, per-day caps,
graph iterations and the distinct-row helpers the jobs share."""
