"""Topic consumers built on Structured Streaming.

Each module defines a consumer that can run indefinitely on a live topic, and a short ``@query``
function that runs it on a recorded topic until all available records are processed.
"""
