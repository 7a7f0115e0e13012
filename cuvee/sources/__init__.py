"""Readers and writers at the edges of the pipeline."""

from cuvee.sources.exports import (
    Exports,
    complete_periods,
    read_exports,
    with_period,
)

__all__ = ["Exports", "complete_periods", "read_exports", "with_period"]
