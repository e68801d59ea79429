"""Test that predictions use only training data and input features, even on tiny training sets."""

import pytest

from tests.support.frames import make_df, values
from transitlake import schemas
from transitlake.analytics import models

TRAIN_CUTOFF = 1_000_000
DELAY_GAINS = {"slow": 400, "fast": 0}
TRAINING_RUNS = [
    (route, 1000, n, n + gain) for route, gain in DELAY_GAINS.items() for n in range(40)
]


def make_runs_df(spark, runs: list[tuple[str, int, int, int]]):
    """Build two updates per half-hour run from (route, start, initial delay, final delay)."""
    rows = []
    for run_index, (route, start, initial_delay, final_delay) in enumerate(runs):
        for step, delay in enumerate((initial_delay, final_delay)):
            stops = [("end", delay, start + 1800 + run_index)]
            rows.append(
                (
                    2 * run_index + step,
                    0,
                    f"T{run_index}",
                    route,
                    start + 1700 * step,
                    stops,
                )
            )
    return make_df(spark, schemas.TRIP_UPDATE, rows)


@pytest.mark.parametrize(
    "predict, column",
    [
        (models.arrival_corrections, "predicted_delay"),
        (models.late_trip_risk, "late_probability"),
    ],
)
def test_labels_after_cutoff_do_not_leak_into_predictions(spark, predict, column):
    def get_predictions(final_delay: int) -> list[float]:
        holdout_runs = [
            (route, TRAIN_CUTOFF, 20, final_delay)
            for route in ("fast", "unseen", "slow")
        ]
        result = values(
            predict(make_runs_df(spark, TRAINING_RUNS + holdout_runs), TRAIN_CUTOFF),
            "trip_id",
            column,
        )
        return [value for _, value in result]

    fast, unseen, slow = get_predictions(final_delay=0)
    assert fast < unseen < slow
    assert get_predictions(final_delay=5000) == pytest.approx([fast, unseen, slow])


def test_predicted_delay_keeps_increasing_with_remaining_travel_time(spark):
    rows = [
        (
            seconds + step,
            0,
            trip,
            "slow",
            TRAIN_CUTOFF + step,
            [("end", 0, TRAIN_CUTOFF + seconds)],
        )
        for trip, seconds in (("L1", 3600), ("L3", 3 * 3600), ("L9", 9 * 3600))
        for step in (0, 1)
    ]
    interleaved_runs = sorted(TRAINING_RUNS, key=lambda run: (run[2], run[0]))
    updates = make_runs_df(spark, interleaved_runs).union(
        make_df(spark, schemas.TRIP_UPDATE, rows)
    )
    predicted = dict(
        values(
            models.arrival_corrections(updates, TRAIN_CUTOFF),
            "trip_id",
            "predicted_delay",
        )
    )
    assert predicted["L1"] < predicted["L3"] < predicted["L9"]


def test_empty_training_set_falls_back_to_reported_delay(spark):
    updates = make_runs_df(spark, [("R", TRAIN_CUTOFF, 20, 500)])
    assert values(
        models.arrival_corrections(updates, TRAIN_CUTOFF), "predicted_delay"
    ) == [20]
    assert values(models.late_trip_risk(updates, TRAIN_CUTOFF), "late_probability") == [
        0.5
    ]


def test_models_fit_on_single_training_run(spark):
    updates = make_runs_df(spark, [("R", 1000, 0, 50), ("R", TRAIN_CUTOFF, 20, 500)])
    assert values(
        models.arrival_corrections(updates, TRAIN_CUTOFF), "predicted_delay"
    ) == [70]
    assert (
        0
        < values(models.late_trip_risk(updates, TRAIN_CUTOFF), "late_probability")[0]
        < 0.5
    )


@pytest.mark.parametrize(
    "delays, classes", [([5], [0]), ([9, 9], [0, 0]), ([900, 0, 900], [1, 0, 1])]
)
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, delays, classes):
    rows = [
        ("T", "R", None, f"S{index}", delay, 1) for index, delay in enumerate(delays)
    ]
    result = models.cluster_stops_by_reliability(
        make_df(spark, schemas.STOP_ROW, rows), 4
    )
    assert [
        cluster_no for _, cluster_no in values(result, "stop_id", "cluster_no")
    ] == classes
