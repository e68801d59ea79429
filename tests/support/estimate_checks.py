"""Check error bounds and invariants for jobs that have no exact expected result."""

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa

from tests.support.compare import run_sql, to_tuples
from transitlake.plans import estimates_sql


def approx_delay_quantiles(result: pa.Table, data_dir: str) -> None:
    delays_by_route = dict(to_tuples(run_sql(estimates_sql.ROUTE_DELAYS, data_dir)))
    assert len(result) == len(delays_by_route)
    for route_id, count, *quantiles in to_tuples(result):
        delays = delays_by_route[route_id]
        assert count == len(delays) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in delays
            assert bisect_left(delays, value) <= (probability + 0.005) * count
            assert bisect_right(delays, value) >= (probability - 0.005) * count


def approx_distinct_trips(result: pa.Table, data_dir: str) -> None:
    exact_counts = {
        row[:2]: row[2]
        for row in to_tuples(run_sql(estimates_sql.DISTINCT_TRIPS, data_dir))
    }
    assert len(result) == len(exact_counts)
    for stop_id, event_date, estimate in to_tuples(result):
        trip_count = exact_counts[stop_id, event_date]
        assert abs(estimate - trip_count) <= max(0.05 * trip_count, 2)


def learn_arrival_correction(result: pa.Table, data_dir: str) -> None:
    pdf = result.to_pandas()
    assert np.isfinite(pdf.predicted_delay).all()
    if len(pdf) >= 1000:
        model_error = np.linalg.norm(pdf.predicted_delay - pdf.final_delay)
        assert model_error <= 0.9 * np.linalg.norm(pdf.stated_delay - pdf.final_delay)


def learn_late_trip_risk(result: pa.Table, data_dir: str) -> None:
    pdf = result.to_pandas()
    assert pdf.late_probability.between(0, 1).all()
    if len(pdf) >= 200:
        num_late = pdf.ended_late.sum()
        concordant_pairs = (
            pdf.late_probability.rank()[pdf.ended_late].sum()
            - num_late * (num_late + 1) / 2
        )
        assert concordant_pairs / (num_late * (len(pdf) - num_late)) >= 0.75
        # The variance is the mean squared error of the best constant predictor.
        assert (
            (pdf.late_probability - pdf.ended_late) ** 2
        ).mean() < pdf.ended_late.var(ddof=0)


def cluster_stop_reliability(result: pa.Table, data_dir: str) -> None:
    pdf = result.to_pandas().round(6)
    features = ["mean_delay", "delay_spread"]
    cluster_means = pdf.groupby("cluster_no").mean_delay.mean()
    assert (
        list(cluster_means.index) == list(range(len(cluster_means)))
        and cluster_means.is_monotonic_increasing
    )
    assert (pdf.groupby(features).cluster_no.nunique() == 1).all()
    if len(pdf.drop_duplicates(features)) >= 100:
        squared_errors = (
            pdf[features] - pdf.groupby("cluster_no")[features].transform("mean")
        ) ** 2
        assert len(cluster_means) == 4
        assert squared_errors.to_numpy().sum() <= 0.4 * pdf[features].var(
            ddof=0
        ).sum() * len(pdf)


def infer_route_stop_order(result: pa.Table, data_dir: str) -> None:
    pdf = result.to_pandas().sort_values("stop_no")
    for _, stops in pdf.groupby(["route_id", "direction_no"]):
        assert list(stops.stop_no) == list(range(1, len(stops) + 1))
        assert stops.stop_id.is_unique
        assert stops.stop_id.iloc[-1] == stops.terminal_stop.iloc[0]
