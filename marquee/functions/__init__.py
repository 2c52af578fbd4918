"""Column expressions: text parsing, keys and bins."""

from marquee.functions.bins import bin_feature, bin_names
from marquee.functions.keys import seeded_hash, stable_title_id, title_key_text
from marquee.functions.text import (
    coerce_year,
    duration_minutes,
    duration_seasons,
    null_markers,
    split_labels,
    strip,
)

__all__ = [
    "bin_feature", "bin_names", "duration_minutes", "duration_seasons",
    "null_markers", "seeded_hash", "stable_title_id", "strip",
    "title_key_text",
]
