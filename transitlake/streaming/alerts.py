"""Streaming alerts for severely delayed trips and for delays that are unusual for their stop."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from transitlake import schemas
from transitlake.functions.ids import named
from transitlake.functions.stop_lists import next_stop
from transitlake.operators import joins
from transitlake.operators.ordered import KeyOrder, max_before
from transitlake.operators.quantiles import nearest_rank, value_counts
from transitlake.operators.trips import LOG_VERSION, TRIP_KEY, filter_dated_trips
from transitlake.schemas import BOOLEAN, INT, LONG, STRING, struct_of
from transitlake.sources import storage
from transitlake.sources.keyed_tables import TableSpec, MergeOnReadTable
from transitlake.streaming.runner import Run
from transitlake.thresholds import LATE_THRESHOLD_SECONDS

DELAY_ALERT_SCHEMA = struct_of(
    schemas.LOG_POSITION, schemas.TRIP, trip_timestamp=LONG, delay=INT, alert=STRING
)
ALERT_STATE_SPEC = TableSpec(
    struct_of(trip_id=STRING, last_seq=LONG, newest_time=LONG, alerted=BOOLEAN),
    key=("trip_id",),
    version=("last_seq",),
    by_route=False,
)
UNUSUAL_DELAY_SCHEMA = struct_of(
    schemas.LOG_POSITION,
    schemas.TRIP,
    stop_id=STRING,
    arrival_delay=INT,
    baseline_delay=INT,
    baseline_rows=LONG,
)

_BASELINE_KEY = ["route_id", "stop_id"]
_STEP_ROWS_PER_TASK = 2_000_000


def start_delay_alerts(
    updates: DataFrame,
    alerts: storage.BatchFolder,
    state: MergeOnReadTable,
    quarantine: storage.BatchFolder,
    run: Run,
    raise_threshold: int = LATE_THRESHOLD_SECONDS,
    clear_threshold: int = 120,
    step_rows: int | None = None,
) -> StreamingQuery:
    """Start a stream that raises and clears alerts based on each trip's next-stop delay.

    An alert is raised once above `raise_threshold` and cleared at or below `clear_threshold`; this
    hysteresis prevents flapping. Messages older than one already seen are ignored. Batches must
    arrive in `seq` order, but rows within a batch need not. A new row whose trip has already
    advanced past its `seq` is quarantined as `out_of_order`, because processing it could require
    retracting alerts.

    Large batches are split into `seq` ranges of at most `step_rows` rows, committed separately.
    """
    spark = updates.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    step_rows = step_rows or shuffle_partitions * _STEP_ROWS_PER_TASK
    received_sink = storage.BatchFolder(spark, f"{run.checkpoint}/received")
    delays = (
        filter_dated_trips(updates)
        .select(*TRIP_KEY, *LOG_VERSION, next_stop("arrival_delay").alias("delay"))
        .where("delay IS NOT NULL")
    )

    def process_step(step_df: DataFrame, history_df: DataFrame, step_id: str) -> None:
        key_order = KeyOrder.of(step_df, ["trip_id"], ["seq"])
        with_state_df = joins.join_lookup(
            key_order.thinned(step_df), state.read(), ["trip_id"], "left"
        )
        if state.last_commit() is not None and not alerts.has(step_id):
            late_df = (
                with_state_df.where("seq <= last_seq")
                .select(*delays.columns)
                .distinct()
            )
            out_of_order_df = late_df.join(history_df, "seq", "left_anti")
            quarantine.append(
                out_of_order_df.withColumn("reason", lit("out_of_order")), step_id
            )
        new_df = with_state_df.where("last_seq IS NULL OR seq > last_seq")
        with storage.cached(
            _compute_alert_states(new_df, key_order, raise_threshold, clear_threshold)
        ) as states_df:
            # Write alerts first: once the state has advanced, a replay cannot recompute them.
            alerts.append(_get_alert_transitions(states_df), step_id)
            state.append(_get_latest_alert_states(states_df))

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        tagged_df = batch_df.withColumn("batch", lit(batch_id)).sortWithinPartitions(
            "seq"
        )
        stored_df = received_sink.append(tagged_df, batch_id)
        history_df = received_sink.read(stored_df.schema).where(
            col("batch") != batch_id
        )
        for min_seq, max_seq in _split_seq_ranges(stored_df, step_rows):
            step_id = f"{batch_id}-{min_seq}-{max_seq}"
            in_range = col("seq").between(min_seq, max_seq)
            marker_dir = f"{run.checkpoint}/steps/{step_id}"
            if not storage.is_complete(spark, marker_dir):
                process_step(
                    stored_df.where(in_range).drop("batch"),
                    history_df.where(in_range),
                    step_id,
                )
                storage.mark_complete(spark, marker_dir)

    return run.each_batch(delays, process_batch)


def _split_seq_ranges(df: DataFrame, max_rows: int) -> Iterator[tuple[int, int]]:
    """Yield ascending ranges covering `df`, each with at most `max_rows` rows or a single `seq`."""
    row_count, min_seq, max_seq = df.selectExpr(
        "count(*)", "min(seq)", "max(seq)"
    ).first()
    if row_count > max_rows and min_seq < max_seq:
        in_lower_half = col("seq") <= (min_seq + max_seq) // 2
        yield from _split_seq_ranges(df.where(in_lower_half), max_rows)
        yield from _split_seq_ranges(df.where(~in_lower_half), max_rows)
    elif row_count:
        yield min_seq, max_seq


def _get_alert_transitions(states_df: DataFrame) -> DataFrame:
    alert = expr("IF(is_alerted, 'raised', 'cleared')")
    return (
        states_df.where("is_alerted != was_alerted")
        .withColumn("alert", alert)
        .to(DELAY_ALERT_SCHEMA)
    )


def _get_latest_alert_states(states_df: DataFrame) -> DataFrame:
    return states_df.groupBy("trip_id").agg(
        expr("max(seq) AS last_seq"),
        expr("max(greatest(trip_timestamp, newest_time)) AS newest_time"),
        expr("max_by(is_alerted, seq) AS alerted"),
    )


def _compute_alert_states(
    new_df: DataFrame, key_order: KeyOrder, raise_threshold: int, clear_threshold: int
) -> DataFrame:
    """Add the trip's alert state before (`was_alerted`) and after (`is_alerted`) each new row.

    The state depends only on the last delay that met either threshold, so it is computed as a
    running maximum rather than a loop over the trip's rows. Duplicates sort after their original
    and do not change the state.
    """
    verdict_sql = f"""CASE WHEN trip_timestamp < greatest(newest_time, newest_before) THEN NULL
                       WHEN delay > {raise_threshold} THEN true
                       WHEN delay <= {clear_threshold} THEN false END AS verdict"""
    with_max_time_df = key_order.scan(
        new_df, newest_before=max_before(col("trip_timestamp"))
    )
    state_update = expr("IF(verdict IS NULL, NULL, struct(seq, verdict))")
    return key_order.scan(
        with_max_time_df.selectExpr("*", verdict_sql), last=max_before(state_update)
    ).selectExpr(
        "*",
        "coalesce(last.verdict, alerted, false) AS was_alerted",
        "coalesce(verdict, last.verdict, alerted, false) AS is_alerted",
    )


def compute_delay_baselines(stops: DataFrame, percentile: int = 95) -> DataFrame:
    """Compute the nearest-rank `percentile` of arrival delay for each route and stop."""
    valid_df = stops.where(named(*_BASELINE_KEY) & col("arrival_delay").isNotNull())
    return value_counts(valid_df, _BASELINE_KEY, "arrival_delay").agg(
        nearest_rank("arrival_delay", percentile).alias("baseline_delay"),
        F.sum("weight").alias("baseline_rows"),
    )


def start_unusual_delays(
    updates: DataFrame, stops: DataFrame, output_path: str, run: Run
) -> StreamingQuery:
    """Append messages whose next-stop delay exceeds the stop's baseline to a Parquet directory.

    Baselines are computed from `stops` once and stored with the checkpoint, so a restarted stream
    reuses them. Flagged messages are deduplicated against the existing output.
    """
    baselines = storage.write_if_incomplete(
        compute_delay_baselines(stops), f"{run.checkpoint}/baselines"
    )
    delays = updates.where(named("trip_id", "route_id")).select(
        "seq",
        "trip_id",
        "route_id",
        next_stop("stop_id").alias("stop_id"),
        next_stop("arrival_delay").alias("arrival_delay"),
    )
    lookup_df = joins.broadcast_if_small(baselines)

    # Join per micro-batch so that AQE can split skewed stops when the baselines are large.
    def process_batch(batch_df: DataFrame, _: str) -> None:
        unusual_df = batch_df.join(lookup_df, _BASELINE_KEY).where(
            "arrival_delay > baseline_delay"
        )
        with storage.cached(
            unusual_df.select(*UNUSUAL_DELAY_SCHEMA.names).distinct()
        ) as flagged_df:
            min_seq, max_seq = flagged_df.selectExpr("min(seq)", "max(seq)").first()
            if min_seq is not None:
                storage.append_missing(
                    flagged_df,
                    output_path,
                    ["seq"],
                    f"seq BETWEEN {min_seq} AND {max_seq}",
                )

    return run.each_batch(delays, process_batch)
