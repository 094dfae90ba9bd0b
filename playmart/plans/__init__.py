"""Ready-to-run jobs. Each takes a session and a folder of source tables and returns its result.

A job that needs stored tables works in a warehouse of its own in shared scratch space, so jobs can run in
any order and never touch their sources. They double as worked examples of the library.
"""
