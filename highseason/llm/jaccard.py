"""A Jaccard similarity threshold and its derived bounds, using integer arithmetic so that boundary cases are exact.

The bounds follow Bayardo, Ma and Srikant (2007) and Xiao, Wang, Lin and Yu (2008).
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr


class JaccardThreshold:
    """A Jaccard similarity threshold whose predicates accept both numbers and Spark columns."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"a Jaccard threshold lies above 0 and at most at 1, not at {threshold}"
            )
        self.part, self.whole = (
            Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )

    def reached(self, overlap, size, other_size):
        """Return whether two sets of the given sizes meet the threshold when they share `overlap` elements."""
        return (self.part + self.whole) * overlap >= self.part * (size + other_size)

    def reachable(self, overlap, size):
        """Return whether a set can meet the threshold when it shares only `overlap` elements with another set."""
        return self.whole * overlap >= self.part * size

    def tolerates(self, difference, size, other_size):
        """Return whether two sets of the given sizes meet the threshold with a symmetric difference of `difference`."""
        return (self.part + self.whole) * difference <= (self.whole - self.part) * (
            size + other_size
        )

    def least_overlap(self, size: str) -> Column:
        return expr(f"{size} - {self.prefix_length(size)} + 1")

    def prefix_length(self, size: str) -> str:
        """Return a SQL expression for the length of the prefix of an ordered set that must overlap every similar set."""
        return f"int({self.whole - self.part} * bigint({size}) div {self.whole} + 1)"
