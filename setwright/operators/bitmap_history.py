"""Point-in-time lookups of bit values from a change log.

Queries are merged with events into per-key *timelines* and resolved with a running window. Each event has a timestamp
``at`` and an ``id``. It overwrites the bit with its ``value`` if ``assigns`` is true, and XORs it in otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from setwright.concurrency import run_concurrently
from setwright.operators import range_tree
from setwright.operators.bitmap_search import IN_SPAN, with_spans
from setwright.operators.range_tree import NODE_KEY, POSITION_KEY, ROOT_LEVEL
from setwright.skew import skew_join
from setwright.storage.scratch import materialize

# A bitmap with more changes and queries than this is skewed. Its timelines are split into time slices of about this size.
SKEW_THRESHOLD_ROWS = 250_000

# Time is first split into periods with equal row counts, so that bursts get shorter slices than low-traffic intervals.
_NUM_PERIODS = 64

_EPOCH_MICROS = "((at - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 1 MICROSECOND)"


def look_up_as_of(
    catalog: DataFrame,
    changes: DataFrame,
    probes: DataFrame,
    busy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add ``is_set`` to probes: the value of ``pos`` after all effective changes up to ``probed_at``.

    Bitmaps start empty. The result is null for unknown bitmaps and positions outside the span. Each query first looks up
    the latest range and ``clear_all`` events on its ancestor nodes, which are then merged into the position's timeline.
    """
    valid_probes = (
        with_spans(probes, catalog)
        .filter(IN_SPAN)
        .selectExpr(*POSITION_KEY, "probed_at AS at")
    )
    changes, queries = run_concurrently(
        catalog.sparkSession,
        lambda: materialize(changes.distinct()),
        lambda: materialize(valid_probes.distinct()),
    )
    profiles = materialize(_profile_bitmaps(changes, queries, busy_rows))
    events = _to_range_tree_events(changes)

    ancestors = (
        skew_join(queries, profiles, ["bitmap_id"])
        .selectExpr(
            *POSITION_KEY,
            "at",
            "explode(array_append(sequence(0, top_level), clearing_level)) AS level",
        )
        .filter("level > 0")
        .selectExpr("*", range_tree.NODE_OF_POSITION)
    )
    node_states = _join_as_of(
        ancestors.select(*NODE_KEY, "at").distinct(),
        events.filter("level > 0"),
        NODE_KEY,
        profiles,
    )
    inherited_events = (
        skew_join(
            ancestors, node_states.filter("assigned_at IS NOT NULL"), [*NODE_KEY, "at"]
        )
        .selectExpr(
            *POSITION_KEY,
            "assigned_at AS at",
            "assigned_id AS id",
            "true AS assigns",
            "value",
        )
        .distinct()
    )

    leaf_events = (
        events.filter("level = 0").drop("level").withColumnRenamed("node", "pos")
    )
    results = _join_as_of(
        queries, leaf_events.unionByName(inherited_events), POSITION_KEY, profiles
    ).selectExpr(*POSITION_KEY, "at AS probed_at", "value = 1 AS is_set")
    return skew_join(probes, results, [*POSITION_KEY, "probed_at"], "left").select(
        *probes.columns, "is_set"
    )


def _profile_bitmaps(
    changes: DataFrame, queries: DataFrame, busy_rows: int
) -> DataFrame:
    """Return the tree levels with events for each bitmap and, if skewed, its period boundaries and slices per period."""
    quantiles = ", ".join(str(step / _NUM_PERIODS) for step in range(1, _NUM_PERIODS))
    boundaries = f"concat(array(min(micros)), percentile_approx(micros, array({quantiles})), array(max(micros) + 1))"
    rows = (
        changes.withColumnRenamed("changed_at", "at")
        .unionByName(queries, allowMissingColumns=True)
        .withColumn("micros", expr(_EPOCH_MICROS))
    )
    levels = rows.groupBy("bitmap_id").agg(
        expr(f"coalesce(max({range_tree.TOP_LEVEL}), 0) AS top_level"),
        expr(f"max(IF(op = 'clear_all', {ROOT_LEVEL}, NULL)) AS clearing_level"),
        expr("count(*) AS n_rows"),
    )
    periods = (
        skew_join(
            rows, levels.filter(f"n_rows > {busy_rows}"), ["bitmap_id"], "left_semi"
        )
        .groupBy("bitmap_id")
        .agg(
            expr(f"{boundaries} AS borders"),
            expr(f"count(*) div {busy_rows * _NUM_PERIODS} + 1 AS n_slices"),
        )
    )
    return levels.join(periods, "bitmap_id", "left")


def _to_range_tree_events(changes: DataFrame) -> DataFrame:
    """Convert changes to events on range tree nodes."""
    single_node_changes = changes.filter("op != 'set_range'").selectExpr(
        "*",
        f"IF(op = 'clear_all', {ROOT_LEVEL}, 0) AS level",
        "IF(op = 'clear_all', 0, pos) AS node",
    )
    return single_node_changes.unionByName(
        range_tree.decompose_ranges(changes)
    ).selectExpr(
        *NODE_KEY,
        "changed_at AS at",
        "change_id AS id",
        "op != 'flip' AS assigns",
        "bigint(op IN ('set', 'set_range', 'flip')) AS value",
    )


def _join_as_of(
    queries: DataFrame, events: DataFrame, keys: list[str], profiles: DataFrame
) -> DataFrame:
    """As-of join queries to events on ``keys`` and timestamp ``at``, adding ``value``, ``assigned_at``, ``assigned_id``.

    The time slices of a skewed bitmap are sorted in separate tasks. Each slice reduces to a single event, so a second
    prefix scan over the slices gives the initial state of each.
    """
    skewed = profiles.filter("borders IS NOT NULL").select(
        "bitmap_id", "borders", "n_slices"
    )
    slice_micros = "(borders[period + 1] - borders[period]) div n_slices + 1"
    timeline = (
        skew_join(
            events.unionByName(queries, allowMissingColumns=True),
            skewed,
            ["bitmap_id"],
            "left",
        )
        .selectExpr("*", f"{_EPOCH_MICROS} AS micros", "id IS NULL AS is_question")
        .selectExpr(
            "*",
            "array_size(filter(borders, _border -> _border <= micros)) - 1 AS period",
        )
        .selectExpr(
            "*",
            f"period * n_slices + (micros - borders[period]) div ({slice_micros}) AS slice",
        )
    )
    scanned = materialize(
        _scan(timeline, [*keys, "slice"], "at, id NULLS LAST")
        .selectExpr("*", "slice IS NOT NULL AND next_slice IS NULL AS ends_slice")
        .filter("is_question OR ends_slice")
        .select(
            *queries.columns,
            "slice",
            "is_question",
            "ends_slice",
            "assigned_at",
            "assigned_id",
            "value",
        )
    )
    slice_events = scanned.filter("ends_slice").selectExpr(
        *keys,
        "slice",
        "assigned_at AS at",
        "assigned_id AS id",
        "assigned_at IS NOT NULL AS assigns",
        "value",
    )
    initial_states = _scan(slice_events, keys, "slice").selectExpr(
        *keys, "next_slice AS slice", "struct(assigned_at, assigned_id, value) AS start"
    )
    local_results = scanned.filter("is_question")
    carried_over = (
        local_results.filter("slice IS NOT NULL AND assigned_at IS NULL")
        .join(initial_states, [*keys, "slice"], "left")
        .selectExpr(
            *queries.columns,
            "start.assigned_at",
            "start.assigned_id",
            "value ^ coalesce(start.value, 0) AS value",
        )
    )
    return carried_over.union(
        local_results.filter("slice IS NULL OR assigned_at IS NOT NULL").select(
            *carried_over.columns
        )
    )


def _scan(events: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Replace each event's ``value`` with the running value for its key. Add the last assignment and the next slice."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"
    running_window = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    return events.selectExpr(
        "*", f"bit_xor(IF(NOT assigns, value, 0)) {running_window} AS toggled"
    ).selectExpr(
        "* EXCEPT (value, toggled)",
        f"last(IF(assigns, at, NULL), true) {running_window} AS assigned_at",
        f"last(IF(assigns, id, NULL), true) {running_window} AS assigned_id",
        f"coalesce(last(IF(assigns, value ^ toggled, NULL), true) {running_window}, 0) ^ toggled AS value",
        f"lead(slice) OVER ({window}) AS next_slice",
    )
