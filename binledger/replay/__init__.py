"""Replay all three feeds in time order, with the same result as applying messages sequentially.

Messages are processed in bulk. Each depends only on earlier ones, so the history of the master
tables is computed with ordered scans, repeated until the outcomes converge. Pickups are then
matched to that history with as-of joins.

Ids change during a replay, so each company and container has a stable surrogate key, its *row*
number: the stored id, or a generated one for inserts. Deletes and rekeys cascade once, at the end.
"""
