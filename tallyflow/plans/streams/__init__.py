"""Streaming jobs that read from a landing folder. On restart, they resume from the checkpoint under `output`.

Each micro-batch has at most `intake_limit` messages. Without a `trigger`, a job processes the backlog and returns;
with one, such as "1 minute", it polls for new messages at that interval and runs indefinitely.
"""
