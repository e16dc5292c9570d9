"""Structured Streaming jobs that incrementally maintain stored tables.

Each job takes a streaming DataFrame and a directory, and returns a started query with the table it
maintains. Restarting a job on the same directory resumes it. No watermarks are used: late rows are
never dropped, and results do not depend on arrival order or micro-batch boundaries.
"""
