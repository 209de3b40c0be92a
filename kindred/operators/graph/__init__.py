"""Friend-graph operators.

Three schemas are used throughout:

* *friend lists* ``(user_id, friends)``: raw adjacency lists, which may contain invalid entries.
* *links* ``(user_id, friend_id)``: directed edges, one row per list entry.
* *pairs* ``(user_a, user_b, ...)``: unordered pairs of users, smaller id first.
"""
