"""Structured Streaming jobs over request events, log lines and health samples.

Each job reads a folder as a file stream, keeps its state and progress in a
checkpoint folder, and writes idempotently, so it can be stopped and resumed
(or lose executors) without losing or repeating output.
"""
