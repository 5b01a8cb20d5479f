"""Check that sketches and samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np

from martkit.analytics import estimates
from martkit.analytics.fares import fare_density
from martkit.analytics.rankings import collect_extreme_trips
from tests.compare import assert_rows_equal, to_pandas, rows_of
from tests.tables import is_number, read_rows, write_tables


def test_approx_quantiles_are_input_values_within_rank_error(spark, odd_dir):
    totals = defaultdict(list)
    for trip in read_rows(odd_dir, "yellow_trips"):
        if is_number(trip["total_amount"]):
            totals[trip["file_date"]].append(trip["total_amount"])
    rows = rows_of(estimates.approx_fare_quantiles(spark, odd_dir))
    assert len(rows) == 5 * len(totals)
    for month, percent, n, estimate in rows:
        values = sorted(totals[month])
        tolerance = 0.001 * n + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= n * percent / 100 <= max_rank + tolerance


def test_approx_distinct_visitors_is_close_to_exact_count(spark, tmp_path):
    visitors = {"/": 20_000, "/A": 300, "/a": 1, "": 0}
    views = [
        {"url": url, "account_id": account}
        for url, count in {**visitors, None: 3}.items()
        for account in [None, *range(count)] * 2
    ]
    result = estimates.approx_distinct_visitors(
        spark, write_tables(tmp_path, page_views=views)
    )
    rows = rows_of(result)
    assert len(rows) == len(visitors)
    for url, row_count, estimate in rows:
        assert row_count == 2 * (visitors[url] + 1)
        assert abs(estimate - visitors[url]) <= 0.05 * visitors[url]


def test_approx_distinct_visitors_ignores_row_order_and_duplicates(spark, tmp_path):
    views = [{"url": "/", "account_id": account} for account in range(9000)]
    results = [
        estimates.approx_distinct_visitors(
            spark, write_tables(tmp_path / name, page_views=rows)
        )
        for name, rows in (("once", views), ("backwards", views[::-1] * 2))
    ]
    assert len({result.first().visitors for result in results}) == 1


def test_samples_have_expected_sizes_and_are_reproducible_by_seed(spark, tmp_path):
    # Trips with the same payment type are identical rows but must still be sampled independently.
    trips = [
        {"payment_type": payment} for payment in (1, 2, 3, 4, None) for _ in range(3000)
    ]
    data_dir = write_tables(tmp_path, yellow_trips=trips)

    def count_sampled_trips(seed):
        sample = estimates.trip_samples(spark, data_dir, seed)
        return Counter(rows_of(sample.select("sample_kind", "payment_type")))

    sample_counts = count_sampled_trips(1)
    assert sample_counts == count_sampled_trips(1) != count_sampled_trips(2)
    assert (
        sum(n for (kind, _), n in sample_counts.items() if kind == "fixed_size") == 1000
    )
    for payment in (1, 2, 3, 4, None):
        stratum_size = 3000 * estimates.PAYMENT_FRACTIONS.get(payment, 0)
        sizes = {
            "plain": 300,
            "replacement": 300,
            "fixed_size": 200,
            "stratified": stratum_size,
        }
        for kind, size in sizes.items():
            assert abs(sample_counts[kind, payment] - size) <= 5 * math.sqrt(size)


def test_random_split_and_draws_are_unbiased_and_independent(spark, tmp_path):
    interests = [None, [], ["a", "a", None, "b", "c"]]
    accounts = [{"account_id": i, "interests": interests[i % 3]} for i in range(9000)]
    split = estimates.accounts_random_split(
        spark, write_tables(tmp_path, accounts=accounts)
    )
    split_pdf = to_pandas(split)
    draws = np.array(
        [split_pdf.arm == "a", split_pdf.uniform_draw, split_pdf.normal_draw]
    )
    assert np.allclose(draws.mean(axis=1), [0.7, 0.5, 0], atol=0.04)
    assert np.allclose(np.cov(draws), np.diag([0.21, 1 / 12, 1]), atol=0.04)
    permutations = set()
    for account, *_, shuffled, count in rows_of(split):
        original = interests[account % 3]
        assert Counter(shuffled) == Counter(original)
        assert count == (None if original is None else len(original))
        permutations.add(tuple(shuffled or ()))
    assert len(permutations) == 1 + 60


def test_density_returns_full_grid_when_all_fares_are_out_of_range(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, yellow_trips=[{"fare_amount": 9e9}], green_trips=[]
    )
    assert_rows_equal(
        fare_density(spark, data_dir), [("yellow", fare, 0.0) for fare in range(101)]
    )


def test_collect_extreme_trips_returns_ranked_pandas_dataframe(spark, odd_dir):
    trips_pdf = collect_extreme_trips(spark, odd_dir, places=7)
    assert trips_pdf.place.tolist() == list(range(1, 8))
    assert (
        trips_pdf.high_total.is_monotonic_decreasing
        and trips_pdf.low_total.is_monotonic_increasing
    )
