"""Similarity thresholds."""

from fractions import Fraction


def exact_threshold(threshold: float) -> Fraction:
    """Convert ``threshold`` to a fraction so that rounding never excludes a similarity exactly equal to it."""
    if not 0 < threshold <= 1:
        raise ValueError(f"A threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(1_000_000)
