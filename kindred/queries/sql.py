"""SQL fragments for the brute-force DuckDB reference implementation of each query.

Unless stated otherwise, each fragment is one or more common table expressions (CTEs).
"""

LISTS = "lists AS (SELECT row_number() OVER () AS list_id, user_id, friends FROM friend_lists)"

CHECKED_ADJACENCY = """
    fields AS (
        SELECT *, split_part(line, chr(9), 1) AS owner,
               [t FOR t IN string_split(split_part(line, chr(9), 2), ',') IF t != ''] AS tokens
        FROM adjacency_lines),
    checked AS (
        SELECT *, [regexp_full_match(t, '[+-]?[0-9]+') AND try_cast(t AS BIGINT) IS NOT NULL
                   FOR t IN list_prepend(owner, tokens)] AS is_id
        FROM fields)"""

TEXT_LISTS = f"""{CHECKED_ADJACENCY},
    lists AS MATERIALIZED (
        SELECT line_id AS list_id, try_cast(owner AS BIGINT) AS user_id, try_cast(tokens AS BIGINT[]) AS friends
        FROM checked WHERE list_bool_and(is_id))"""

# These CTEs depend on the `lists` CTE.
ENTRIES = """
    entries AS MATERIALIZED (
        FROM (SELECT list_id, user_id, unnest(friends) AS friend_id FROM lists) WHERE friend_id IS NOT NULL),
    users AS (SELECT user_id FROM lists UNION SELECT friend_id FROM entries),
    sets AS (SELECT DISTINCT user_id AS list_id, user_id, friend_id FROM entries WHERE user_id != friend_id),
    neighbours AS (FROM sets UNION SELECT friend_id, friend_id, user_id FROM sets)"""

GRAPH = f"{LISTS}, {ENTRIES}"

PAIR_SCORES = """
    pair_scores AS (
        SELECT user_a, user_b, if(bool_or(known), 0, count(*)) AS mutual_friends
        FROM (SELECT a.friend_id AS user_a, b.friend_id AS user_b, false AS known
              FROM entries a JOIN entries b ON a.list_id = b.list_id AND a.friend_id < b.friend_id
              UNION ALL SELECT least(user_id, friend_id), greatest(user_id, friend_id), true FROM entries
              UNION ALL SELECT user_id, user_id, true FROM lists)
        GROUP BY ALL)"""

USABLE_FRIEND_EVENTS = """
    usable AS (
        SELECT DISTINCT * FROM friend_events
        WHERE action IN ('add', 'remove') AND friend_id IS NOT NULL AND event_ts IS NOT NULL)"""


def candidates(
    entries: str = "entries", score_exprs: str = "count(*) AS mutual_friends"
) -> str:
    """Build a subquery of all unlinked user pairs that appear in the same friend list in ``entries``."""
    return f"""(
        SELECT a.friend_id AS user_id, b.friend_id AS candidate_id, {score_exprs}
        FROM {entries} a JOIN {entries} b ON a.list_id = b.list_id AND a.friend_id != b.friend_id
        ANTI JOIN {entries} x ON x.user_id = a.friend_id AND x.friend_id = b.friend_id
        ANTI JOIN {entries} y ON y.user_id = b.friend_id AND y.friend_id = a.friend_id
        GROUP BY a.friend_id, b.friend_id)"""


def top_ten_per_user(
    relation: str, order_by: str = "mutual_friends DESC, candidate_id"
) -> str:
    """Build a subquery of each user's top ten rows in ``relation``, with their ``rank``."""
    return f"""(
        SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY {order_by}))::INT AS rank
        FROM {relation} QUALIFY rank <= 10)"""


def recommendation_lists(entries: str = "entries") -> str:
    """Build a subquery of each user's top ten candidates as comma-separated ``ids``, with their count ``n``."""
    return f"""(
        SELECT user_id, string_agg(candidate_id, ',' ORDER BY rank) AS ids, count(*) AS n
        FROM {top_ten_per_user(candidates(entries))} GROUP BY user_id)"""


def links_after(events: str = "usable") -> str:
    """Build a subquery of the links after applying ``events``, with the same schema as ``entries``."""
    return f"""(
        SELECT user_id AS list_id, user_id, friend_id
        FROM (FROM {events} UNION ALL BY NAME SELECT user_id, friend_id, 'add' AS action FROM entries)
        QUALIFY action = 'add' AND 1 = row_number() OVER (
            PARTITION BY user_id, friend_id ORDER BY event_ts DESC NULLS LAST, event_id DESC))"""


RECOMMENDATIONS = f"{GRAPH}, offers AS {top_ten_per_user(candidates())}"


def valid_vectors(table: str, column: str = "features", dims: int = 58) -> str:
    """Build a subquery of the rows whose first ``dims`` values are finite, selecting those as ``features``."""
    return f"""(
        SELECT * EXCLUDE ({column}), {column}[:{dims}]::DOUBLE[] AS features FROM {table}
        WHERE len([x FOR x IN {column}[:{dims}] IF isfinite(x)]) = {dims})"""


def parsed_lines(table: str) -> str:
    """Build a subquery that parses the first 58 fields of ``line`` into ``features``, null where non-numeric."""
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""(
        SELECT *, [if(regexp_full_match(f, '{number_pattern}'), try_cast(f AS DOUBLE), NULL)
                   FOR f IN string_split(line, ' ')[:58]] AS features
        FROM {table})"""


POINTS = f"points AS MATERIALIZED {valid_vectors('point_vectors')}"

PROFILES = f"""{POINTS},
    profiles AS MATERIALIZED (
        SELECT user_id, user_id AS point_id, list(mean ORDER BY dim) AS features, max(n) AS n_points
        FROM (SELECT user_id, dim, avg(features[dim + 1]) AS mean, count(*) AS n
              FROM points, range(58) dims(dim) WHERE user_id IS NOT NULL GROUP BY ALL)
        GROUP BY user_id)"""


def distance(
    left: str = "features", right: str = "centroid", metric: str = "'l2'"
) -> str:
    """Build an expression for the L1 or squared L2 distance between two lists. ``metric`` is a SQL expression."""
    term = f"if({metric} = 'l1', abs(z[1] - z[2]), (z[1] - z[2]) * (z[1] - z[2]))"
    return f"list_sum([{term} FOR z IN list_zip({left}, {right})])"


def rounded(value: str) -> str:
    """Build an expression that rounds to five decimals. Ties, judged on the printed value, round away from zero."""
    scaled_floor = f"floor(abs({value}) * 1e5)"
    return f"(sign({value}) * ({scaled_floor} + (abs({value}) >= ({scaled_floor} + 0.5) / 1e5)::INT) / 1e5 + 0.0)"


def initial_models(set_names: str = "'random'", metrics: str = "'l2'") -> str:
    """Build a subquery of models ``(run, metric, cluster_id, centroid)`` from the named initial centroid sets."""
    return f"""(
        SELECT start_set AS run, unnest([{metrics}]) AS metric, cluster_id::INT AS cluster_id, centroid
        FROM start_centroids WHERE start_set IN ({set_names}))"""


def nearest(models: str, points: str = "points") -> str:
    """Build a subquery of each point's nearest ``cluster_id`` and its ``distance``, once per model."""
    assignment_distance = f"""if(metric = 'l2', list_distance(features, centroid), {distance(metric="'l1'")})"""
    return f"""(
        SELECT p.*, run, metric, cluster_id, centroid, {distance(metric="metric")} AS distance
        FROM (SELECT run, metric, point_id, min(struct_pack(d := {assignment_distance}, id := cluster_id)).id AS cluster_id
              FROM {points}, {models} GROUP BY ALL)
        JOIN {points} p USING (point_id) JOIN {models} USING (run, metric, cluster_id))"""


LABELLED = f"{POINTS}, labelled AS MATERIALIZED {nearest(initial_models())}"


def lloyd(
    models: str,
    points: str = "points",
    iterations: int = 20,
    update: str = "avg",
    tolerance: float = 0,
) -> str:
    """Build CTEs for Lloyd's algorithm: the recursive per-iteration ``history`` and the final state ``fitted``."""
    return f"""
    history AS (
        SELECT -1 AS iteration, run, metric, cluster_id, centroid, 'inf'::DOUBLE AS shift,
               0::BIGINT AS n_points, 0::DOUBLE AS cost, 0::BIGINT AS cost_truncated, []::BIGINT[] AS members
        FROM {models}
        UNION ALL (
            WITH going AS (FROM history QUALIFY iteration < {iterations - 1} AND max(shift) OVER () >= {tolerance}),
            assigned AS {nearest("going", points)},
            centres AS (
                SELECT run, metric, cluster_id, dim, {update}(x) AS centre
                FROM (SELECT *, unnest(features) AS x, generate_subscripts(features, 1) AS dim FROM assigned)
                GROUP BY ALL),
            moves AS (
                SELECT run, metric, cluster_id, list({rounded("centre")} ORDER BY dim) AS moved
                FROM centres GROUP BY ALL),
            totals AS (
                SELECT run, metric, cluster_id, count(*) AS n, sum(distance) AS total,
                       sum(floor(distance)::BIGINT)::BIGINT AS floors, list(point_id) AS ids
                FROM assigned GROUP BY ALL)
            SELECT iteration + 1, run, metric, cluster_id, coalesce(moved, centroid),
                   coalesce({distance("moved")}, 0), coalesce(n, 0), coalesce(total, 0), coalesce(floors, 0),
                   coalesce(ids, [])
            FROM going LEFT JOIN moves USING (run, metric, cluster_id)
                       LEFT JOIN totals USING (run, metric, cluster_id))),
    fitted AS (FROM history QUALIFY iteration = max(iteration) OVER ())"""


# Select-list items that explode `centroid` into one row per coordinate.
COORDINATES = (
    "(generate_subscripts(centroid, 1) - 1)::INT AS dim, unnest(centroid) AS value"
)
