"""Small least-squares regressions, one per row of a cross-product table.

Summing cross products is an ordinary aggregation, so a fit over any number of observations needs one pass
and no group ever has to fit in a task. The normal equations are then solved by column expressions with the
sweep operator (Goodnight, "A Tutorial on the SWEEP Operator", 1979).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions.measures import added, all_of

# A regressor is collinear if the earlier ones leave less than this fraction of its variation unexplained.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LeastSquares:
    """Least-squares regression of the ``target`` column on the ``regressors`` columns, without an intercept."""

    regressors: Sequence[str]
    target: str

    def cross_products(
        self, product_agg: Callable[[Column, Column], Column]
    ) -> list[Column]:
        """Return the aggregates for `solve`. ``product_agg`` aggregates two columns, e.g. as a weighted sum."""
        return [
            product_agg(F.col(a), F.col(b)).alias(self._cell(a, b))
            for a, b in self._pairs()
        ]

    def solve(self, cross_products: DataFrame) -> DataFrame:
        """Solve each row's normal equations. A collinear regressor gets a coefficient of 0.

        Use the methods below to read the result.
        """
        solved = cross_products.withColumns(
            {f"_scale_{name}": self._at(name, name) for name in self.regressors}
        )
        for pivot in self.regressors:
            diagonal = self._at(pivot, pivot)
            is_independent = diagonal > F.col(f"_scale_{pivot}") * _RANK_TOLERANCE
            solved = solved.withColumn(
                "_inverse", F.when(is_independent, 1 / diagonal).otherwise(0.0)
            ).withColumns(
                {self._cell(a, b): self._swept(a, b, pivot) for a, b in self._pairs()}
            )
        return solved.drop("_inverse", *[f"_scale_{name}" for name in self.regressors])

    def coefficient(self, regressor: str) -> Column:
        return self._at(regressor, self.target)

    def prediction(self) -> Column:
        """Return the predicted value for an observation that has been joined to its solution."""
        return added(self.coefficient(name) * F.col(name) for name in self.regressors)

    def residual_product(self) -> Column:
        """Return the cross product of the residual with itself."""
        return self._at(self.target, self.target)

    def is_unique(self) -> Column:
        """Check for full rank: the swept diagonal is 0 for collinear regressors and negative for the others."""
        return all_of(self._at(name, name) < 0 for name in self.regressors)

    def _swept(self, a: str, b: str, pivot: str) -> Column:
        inverse = F.col("_inverse")
        if a == b == pivot:
            return -inverse
        if pivot in (a, b):
            return self._at(a, b) * inverse
        return self._at(a, b) - self._at(a, pivot) * self._at(pivot, b) * inverse

    def _pairs(self) -> list[tuple[str, str]]:
        return list(combinations_with_replacement([*self.regressors, self.target], 2))

    def _at(self, a: str, b: str) -> Column:
        return F.col(self._cell(a, b))

    @staticmethod
    def _cell(a: str, b: str) -> str:
        return "_{}_by_{}".format(*sorted((a, b)))
