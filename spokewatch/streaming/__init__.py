"""Structured Streaming jobs that consume the topic and the export directory.

Each run processes the data that has arrived since the previous run and then stops. No job uses a
watermark, because theft records span many years and producer clocks lag. Late data is therefore
never dropped, and results don't depend on micro-batch boundaries or job restarts.
"""
