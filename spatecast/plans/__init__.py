"""The jobs. Each takes a session and the folder of raw tables, and returns its result.

Jobs that also write take an ``out_dir``; jobs that depend on the day take the run instant ``run_at``.
"""
