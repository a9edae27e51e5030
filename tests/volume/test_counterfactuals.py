import pytest

from reachline.estimates.causal import _estimate_counterfactuals
from reachline.schemas import AREA_ID
from tests.compare import to_sorted_rows
from tests.spies import get_query_plan
from tests.tables import make_df


def test_fits_on_full_history_and_estimates_only_requested_hours(spark):
    schema = f"{AREA_ID} string, hour long, reduced_micros long, cents long, purchase_count long"
    baseline_rows = [(area, hour, 0, 2000, 2) for area in "AB" for hour in range(400)]
    area_hours = make_df(spark, schema, [*baseline_rows[:-1], ("B", 399, 1, 0, 0)])
    segments = make_df(spark, f"{AREA_ID} string, segment int", [("A", 0), ("B", 0)])
    estimates = _estimate_counterfactuals(
        area_hours, segments, area_hours.where("hour = 399")
    )
    assert "hashpartitioning" not in get_query_plan(estimates)
    assert to_sorted_rows(estimates.select(AREA_ID, "revenue", "counterfactual")) == [
        ("A", 20.0, pytest.approx(20.0, rel=0.01)),
        ("B", 0.0, pytest.approx(20.0, rel=0.01)),
    ]
