"""DataFrame transformations keyed by ``watershed_id``. They perform no I/O.

Functions that build a large, fixed expression are cached, because each column operation costs
several JVM calls. Column expressions are not bound to a session, so they can be reused anywhere.
"""
