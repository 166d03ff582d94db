"""Structured Streaming jobs: per-batch counts with an offset ledger, blacklists, windowed counts
with watermarks, change capture, and fan-out to several sinks.

Every job takes a streaming DataFrame (from the message bus or from landed files), folders for
output and checkpoint, and a trigger. Output written per micro-batch goes to that batch's own
folder, so a batch replayed after a failure replaces its own output instead of adding to it.
"""
