"""Ready-made runs of the warehouse steps over a change feed, each a function of a session and the feed's folder.

A job with ``run_times`` replays the feed: it starts from an empty scratch warehouse, and each run sees the source
as it was at its time. That shows what a schedule would have stored before it is put into production.
"""
