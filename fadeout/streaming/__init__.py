"""Structured Streaming jobs that incrementally update stored tables.

Offline devices send events days late, so no job sets a watermark. Late events are never dropped, and
results do not depend on arrival order or batch boundaries. Each job stores its checkpoint in its own
directory and resumes when restarted on that directory. Replaying a batch is idempotent.
"""
