"""Column-level functions shared by the reports."""

from jobsift.functions.columns import (
    is_nan_safe,
    round_half_up,
    row_digest,
    salary_desc,
    text_key,
)

__all__ = ["is_nan_safe", "round_half_up", "row_digest", "salary_desc", "text_key"]
