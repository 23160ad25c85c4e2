"""One job per published query: each takes a session and the folder holding the feeds.

These are the functions a scheduler (or a user at a shell) calls. Each reads the tables it
needs from ``source_dir`` (one ``<table>.parquet`` per feed) with their declared schemas, runs
the plan and returns the result DataFrame without collecting it. Fixed parameters (as-of dates,
the watched warehouse) are the documented defaults of the build; the library functions they
call take them as arguments.
"""
