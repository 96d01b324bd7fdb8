"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late data is never dropped: keys evicted from the streaming state are looked up in the stored table. Each job processes
all available files and returns its table. Rerunning a job with the same ``out_dir`` resumes from its checkpoint.
"""
