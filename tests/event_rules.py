"""Reference implementations that compute expected results by processing friend events sequentially."""

from collections import defaultdict
from datetime import timedelta


def usable(events):
    """Return valid events as sorted, deduplicated ``(event_ts, event_id, user_id, friend_id, action)`` tuples."""
    valid_events = (
        event
        for event in events
        if event[3] in ("add", "remove") and None not in (event[2], event[4])
    )
    return sorted(
        {
            (ts, event_id, user, friend, action)
            for event_id, user, friend, action, ts, _ in valid_events
        }
    )


def expected_sessions(events, gap):
    sessions = defaultdict(list)
    for ts, _, user, _, action in usable(events):
        if not sessions[user] or ts - sessions[user][-1][2] > gap:
            sessions[user].append([user, ts, ts, 0, 0])
        sessions[user][-1][2] = ts
        sessions[user][-1][3 if action == "add" else 4] += 1
    return sorted(
        tuple(session)
        for user_sessions in sessions.values()
        for session in user_sessions
    )


def expected_return_statuses(events, horizon):
    adds = [row[:4] for row in usable(events) if row[4] == "add" and row[2] != row[3]]
    now = max(event[5] for event in events)
    statuses = []
    for ts, event_id, user, friend in adds:
        reverse_adds = [
            (other_ts - ts, other_id)
            for other_ts, other_id, *edge in adds
            if edge == [friend, user]
        ]
        return_id = next(
            (
                other_id
                for delta, other_id in reverse_adds
                if timedelta(0) <= delta <= horizon
            ),
            None,
        )
        is_reply = any(-horizon <= delta < timedelta(0) for delta, _ in reverse_adds)
        cases = {
            "returned": return_id is not None,
            "reply": is_reply,
            "expired": now - ts > horizon,
            "pending": True,
        }
        statuses.append(
            (event_id, user, friend, return_id, next(filter(cases.get, cases)))
        )
    return sorted(statuses)


def expected_burst_alerts(
    events, threshold=3, half_life=timedelta(hours=6), idle=timedelta(hours=72)
):
    adds = {
        (e[5], e[0], e[1]) for e in events if e[3] == "add" and e[2] not in (None, e[1])
    }
    user_state, alerts = {}, []
    for ts, event_id, user in sorted(adds):
        prev_ts, level = user_state.get(user, (ts, 0))
        level = 1 + (
            level * 0.5 ** ((ts - prev_ts) / half_life) if ts - prev_ts <= idle else 0
        )
        user_state[user] = ts, level
        if level >= threshold:
            alerts.append((event_id, user, level))
    return sorted(alerts)


def expected_trailing_counts(events, window):
    valid_events, results = usable(events), []
    for ts, event_id, user, friend, _ in valid_events:
        recent = [row for row in valid_events if ts - window <= row[0] <= ts]
        sent, received = [row[4] for row in recent if row[2] == user], [
            row[4] for row in recent if row[3] == friend
        ]
        counts = (
            actions.count(action)
            for actions in (sent, received)
            for action in ("add", "remove")
        )
        results.append((event_id, user, friend, *counts))
    return sorted(results)


def expected_audience_size(friend_lists, events, author, as_of):
    follows_author = {
        user: True for user, friends in friend_lists if author in (friends or [])
    }
    follows_author |= {
        row[2]: row[4] == "add"
        for row in usable(events)
        if row[3] == author and row[0] < as_of
    }
    return sum(
        is_following for user, is_following in follows_author.items() if user != author
    )
