"""Schema definitions for ad server reports: fields, counters and measures."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

FieldNames = Mapping[str, Sequence[str]]

NAME_FIELDS = ("campaign", "publisher", "buy_model", "market")
QUALIFICATIONS = ("loopq_ct", "loopq_vt")
ORDERS = ("am_ct", "am_vt", "nc_ct", "nc_vt")
COUNTERS = ("impressions", "clicks", *QUALIFICATIONS, *ORDERS)

# Snapshot measures in report order, each mapped to the counters it sums.
MEASURES = {
    "imps": ("impressions",),
    "clks": ("clicks",),
    "cttvlqs": ("loopq_ct",),
    "vttvlqs": ("loopq_vt",),
    "cttvord": ("am_ct", "nc_ct"),
    "vttvord": ("am_vt", "nc_vt"),
}
MEASURE_COLUMNS = tuple(
    f"{prefix}_{measure}" for measure in MEASURES for prefix in ("total", "out")
)
BUY_KEY = ("campaign", "publisher", "buy_model")
SNAPSHOT_KEY = ("month", *BUY_KEY)

# Rows with the same FACT_KEY are versions of one fact; the highest FACT_VERSION is current.
FACT_KEY = ("report_date", "placement_id", "market")
FACT_VERSION = ("loaded_at", "row_id")

QUALIFICATION_ACTIVITY = "consumer_remarketing_fiber_tv_loopq_success"
ORDER_ACTIVITY = "consumer_order_confirmation_fiber_tv_order"


def report_fields(
    qualification_activity: str = QUALIFICATION_ACTIVITY,
    order_activity: str = ORDER_ACTIVITY,
) -> FieldNames:
    """Map each of the thirteen report fields to its header names, in order of preference.

    The ad server names conversion columns after advertiser-specific activities. For a different
    advertiser, pass their normalized activity names.
    """
    return {
        "date": ("date",),
        "campaign": ("campaign",),
        "publisher": ("site_dcm", "site_dfa"),
        "buy_model": ("placement_cost_structure",),
        "market": ("designated_market_area_dma",),
        "impressions": ("impressions",),
        "clicks": ("clicks",),
        "loopq_ct": (f"{qualification_activity}_click_through_conversions",),
        "loopq_vt": (f"{qualification_activity}_view_through_conversions",),
        "am_ct": (f"{order_activity}_am_click_through_conversions",),
        "am_vt": (f"{order_activity}_am_view_through_conversions",),
        "nc_ct": (f"{order_activity}_nc_click_through_conversions",),
        "nc_vt": (f"{order_activity}_nc_view_through_conversions",),
    }


REPORT_FIELDS = report_fields()


class UnknownFieldError(ValueError):
    """Raised when a requested field does not exist in the header or table."""

    def __init__(self, name: str, available_fields: Iterable[str]):
        super().__init__(
            f"no field named {name}; the fields are: {', '.join(available_fields)}"
        )
