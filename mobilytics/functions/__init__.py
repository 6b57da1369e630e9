"""Column-level parsing and labeling rules shared by every job."""

from mobilytics.functions.parse import (
    parse_amount,
    parse_boolean,
    parse_drop_date,
    parse_flag,
    parse_number,
)
from mobilytics.functions.labels import feature_label, label_text, with_labels

__all__ = [
    "parse_amount",
    "parse_boolean",
    "parse_drop_date",
    "parse_flag",
    "parse_number",
    "feature_label",
    "label_text",
    "with_labels",
]
