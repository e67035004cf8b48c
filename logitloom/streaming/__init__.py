"""Scoring, monitoring and online learning with Structured Streaming.

Each consumer stores its output and checkpoints under one directory. It can be stopped at any point and
restarted from that directory without losing or duplicating rows.
"""
