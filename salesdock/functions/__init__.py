"""Column-level building blocks: every function returns a ``Column`` so the
expressions stay inside Spark's generated code."""

from salesdock.functions.columns import (
    age_group,
    exact_mean,
    first_failing,
    normalize_id,
    pack_ids,
    pct_of,
    round_money,
    trim_spaces,
    unpack_ids,
)
