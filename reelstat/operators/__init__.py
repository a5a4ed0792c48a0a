"""``DataFrame -> DataFrame`` building blocks shared by batch and streaming jobs."""

from reelstat.operators.aggregate import latest_per_key, ranked_top
from reelstat.operators.basic import drop_incomplete, filter_above, keep_columns, keyword_select, require_non_null
from reelstat.operators.lookup import bounded_broadcast, label_codes
from reelstat.operators.quantiles import approx_quantiles, lower_quantile

__all__ = [
    "latest_per_key", "ranked_top", "drop_incomplete", "filter_above", "keep_columns", "keyword_select",
    "require_non_null", "bounded_broadcast", "label_codes", "approx_quantiles", "lower_quantile",
]
