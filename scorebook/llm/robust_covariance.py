"""Per-group minimum covariance determinant (MCD) estimation in Spark SQL.

A group's MCD estimate is the mean and covariance of the most concentrated half of its points, so
it tolerates up to 50% outliers. It is computed with the concentration steps (C-steps) of
Rousseeuw and Van Driessen (1999), from two deterministic initial estimates as in Olive (2004). The
scatter can be shrunk towards a prior (Boudt et al., 2020), so it is defined for any group size.

Each step scans the points once and never collects or sorts a group. Tasks aggregate moments into
narrow distance bins (shells); the closest half is the innermost shells plus a fraction of the next.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.rows import fits_broadcast, lookup_join
from scorebook.sources.folders import Scratch, materialize

_SHELLS_PER_DOUBLING = 64
_LOG_DETERMINANT_TOLERANCE = 0.01
_REWEIGHTING_QUANTILE = 0.975
_NORMAL_INTERQUARTILE_RANGE = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at `value` using the incomplete gamma series."""
    x, shape = value / 2, dof / 2
    orders = (shape + n for n in range(100 + int(value)))
    return sum(math.exp(a * math.log(x) - x - math.lgamma(a + 1)) for a in orders)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Find the chi-square quantile (inverse CDF) at `probability` by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


class RobustCovariance:
    """Fits and applies MCD estimates over the `features` columns, which must be non-null.

    `ridge` is a small standard deviation whose square is added to every variance, keeping the
    matrix invertible when most values in a group are identical. Features should be quantized to a
    binary grid, so that medians need little memory and sums are order-independent.
    """

    def __init__(self, features: Sequence[str], ridge: float):
        self._features = list(features)
        self._ridge = ridge
        self._size = len(self._features)
        self._cells = [(i, j) for i in range(self._size) for j in range(self._size)]
        self._moments = {"n": "1D"} | {f"s{i}": name for i, name in enumerate(features)}
        self._moments |= {
            f"s{i}_{j}": f"{features[i]} * {features[j]}"
            for i, j in self._cells
            if i <= j
        }

    def vague_prior(self, stddev: float) -> Column:
        """Build a prior with a null centre and uncorrelated features that share `stddev`."""
        scatter = [f"{stddev**2 * (i == j)}D" for i, j in self._cells]
        return F.expr(self._estimate(["double(NULL)"] * self._size, scatter))

    def fit(
        self,
        points: DataFrame,
        group_col: str,
        salt_col: str,
        priors: DataFrame,
        prior_weight: float,
    ) -> DataFrame:
        """Fit a reweighted MCD `estimate` (`centre`, `scatter`, `precision`) for each group.

        The centre is not shrunk. The scatter is shrunk towards the group's `estimate` in `priors`,
        weighted as `prior_weight` points. A group converges once a step reduces neither of its
        determinants by 1%. Determinants never increase and the ridge bounds them from below, so
        convergence is guaranteed. If there are too many groups to broadcast, the join is salted by
        `salt_col` to distribute large groups across tasks.
        """
        priors = priors.selectExpr(
            group_col, "estimate AS prior", f"{prior_weight}D AS prior_weight"
        )
        with Scratch("covariance") as scratch:
            fits = scratch.hold(self._starts(points, group_col, priors))
            can_broadcast = fits_broadcast(fits.select(group_col, "estimates"))

            def compute_distances(group_fits: DataFrame) -> DataFrame:
                estimates = group_fits.select(group_col, "estimates")
                joined = lookup_join(
                    points, estimates, group_col, salt_col, can_broadcast
                )
                exploded = joined.select(
                    "*", F.posexplode("estimates").alias("start", "estimate")
                )
                return exploded.withColumn("distance", self.squared_distance())

            while not (unconverged := fits.where("NOT settled")).isEmpty():
                halves = self._closest_halves(compute_distances(unconverged), group_col)
                fits = scratch.replace(
                    fits, self._concentrate(fits.join(halves, group_col, "left"))
                )
            best_fits = fits.withColumn("estimates", F.array(F.array_min("estimates")))
            return materialize(
                self._reweight(best_fits, compute_distances(best_fits), group_col),
                "covariance",
            )

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of each row from its `estimate` column."""
        deltas = [
            f"({name} - estimate.centre[{i}])" for i, name in enumerate(self._features)
        ]
        terms = (
            f"{1 + (i < j)} * estimate.precision[{cell}] * {deltas[i]} * {deltas[j]}"
            for cell, (i, j) in enumerate(self._cells)
            if i <= j
        )
        return F.abs(F.expr(" + ".join(terms)))

    def _starts(
        self, points: DataFrame, group_col: str, priors: DataFrame
    ) -> DataFrame:
        """Build two initial estimates per group, one from the prior and one from the quartiles.

        If the prior has no centre, the classical mean and covariance estimate is used instead.
        """
        quartiles = (
            F.expr(f"percentile({name}, array(0.25, 0.5, 0.75)) AS q{i}")
            for i, name in enumerate(self._features)
        )
        iqr_covariance = [
            (
                f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_INTERQUARTILE_RANGE}D, 2)"
                if i == j
                else "0D"
            )
            for i, j in self._cells
        ]
        median_estimate = self._estimate(
            [f"q{i}[1]" for i in range(self._size)], self._shrunk(iqr_covariance)
        )
        prior_estimate = (
            f"if(prior.centre[0] IS NULL, {self._from_moments(1.0)}, prior)"
        )
        # Initial estimates are not fitted to a half-sample, so the first C-step must replace them.
        initial_estimates = F.transform(
            F.expr(f"array({prior_estimate}, {median_estimate})"),
            lambda estimate: estimate.withField("log_det", F.lit(math.inf)),
        )
        group_stats = (
            points.groupBy(group_col)
            .agg(self._sums(), *quartiles)
            .join(priors, group_col)
        )
        initial_fits = group_stats.select(
            *priors.columns, initial_estimates.alias("estimates")
        )
        return initial_fits.withColumn("settled", F.lit(False))

    def _closest_halves(self, distances: DataFrame, group_col: str) -> DataFrame:
        """Aggregate moments over the half of each group closest to each of its estimates."""
        shell = F.floor(F.log2(1 + F.col("distance")) * _SHELLS_PER_DOUBLING).alias(
            "shell"
        )
        window = Window.partitionBy(group_col, "start")
        half_count = F.ceil(F.sum("sums.n").over(window) / 2)
        inner_count = F.sum("sums.n").over(window.orderBy("shell")) - F.col("sums.n")
        weighted_sums = (
            F.expr(f"sum(share * sums.{name}) AS {name}") for name in self._moments
        )
        return (
            distances.groupBy(group_col, "start", shell)
            .agg(self._sums())
            .repartition(group_col)
            .withColumn(
                "share",
                F.least(F.lit(1.0), (half_count - inner_count) / F.col("sums.n")),
            )
            .where("share > 0")
            .groupBy(group_col, "start")
            .agg(F.struct(*weighted_sums).alias("sums"))
            .groupBy(group_col)
            .agg(F.expr("sort_array(collect_list(struct(start, sums))).sums AS halves"))
        )

    def _concentrate(self, fits: DataFrame) -> DataFrame:
        """Run a C-step: refit from `halves`, keeping each estimate that lowers the determinant."""
        refitted = (
            f"transform(halves, sums -> {self._from_moments(self._consistency(0.5))})"
        )
        best_estimates = (
            f"zip_with(estimates, {refitted}, (old, new) -> least(old, new))"
        )
        improvements = (
            "zip_with(estimates, tighter, (old, new) -> old.log_det - new.log_det)"
        )
        return (
            fits.withColumn("tighter", F.expr(f"coalesce({best_estimates}, estimates)"))
            .withColumn(
                "settled",
                F.array_max(F.expr(improvements)) <= _LOG_DETERMINANT_TOLERANCE,
            )
            .withColumn("estimates", F.col("tighter"))
            .drop("halves", "tighter")
        )

    def _reweight(
        self, fits: DataFrame, distances: DataFrame, group_col: str
    ) -> DataFrame:
        """Refit on all inliers of the raw estimate to improve statistical efficiency."""
        estimate = self._from_moments(self._consistency(_REWEIGHTING_QUANTILE))
        cutoff = chi_square_quantile(_REWEIGHTING_QUANTILE, self._size)
        inliers = (
            distances.where(F.col("distance") <= cutoff)
            .groupBy(group_col)
            .agg(self._sums())
        )
        return fits.join(inliers, group_col, "left").selectExpr(
            group_col, f"if(sums IS NULL, estimates[0], {estimate}) AS estimate"
        )

    def _consistency(self, fraction: float) -> float:
        """Return the consistency factor for the innermost `fraction` of a normal distribution."""
        return fraction / chi_square_cdf(
            chi_square_quantile(fraction, self._size), self._size + 2
        )

    def _sums(self) -> Column:
        sums = (
            F.expr(f"sum({term}) AS {name}") for name, term in self._moments.items()
        )
        return F.struct(*sums).alias("sums")

    def _from_moments(self, scale: float) -> str:
        means = [f"sums.s{i} / sums.n" for i in range(self._size)]
        covariance = [
            f"{scale}D * (sums.s{min(i, j)}_{max(i, j)} - sums.s{i} * sums.s{j} / sums.n) / sums.n"
            for i, j in self._cells
        ]
        return self._estimate(means, self._shrunk(covariance))

    def _shrunk(self, covariance: Sequence[str]) -> list[str]:
        return [
            f"(sums.n * {entry} + prior_weight * prior.scatter[{cell}]) / (sums.n + prior_weight)"
            for cell, entry in enumerate(covariance)
        ]

    def _estimate(self, centre: Sequence[str], covariance: Sequence[str]) -> str:
        """Build SQL that adds the ridge to a row-major covariance matrix and inverts it."""
        size = self._size
        add_ridge = (
            f"(entry, cell) -> entry + if(cell % {size + 1} = 0, {self._ridge**2}D, 0D)"
        )
        row = f"(cell DIV {size})"
        column = f"(cell % {size})"
        pivot = f"swept.m[k * {size + 1}]"
        return f"""transform(array(array({", ".join(covariance)})), scatter -> aggregate(
            sequence(0, {size - 1}),
            named_struct('m', transform(scatter, {add_ridge}), 'log_det', 0D),
            (swept, k) -> named_struct(
                'm', transform(swept.m, (entry, cell) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / {pivot}
                    WHEN {row} = k OR {column} = k THEN entry / {pivot}
                    ELSE entry
                        - swept.m[cell - {column} + k] * swept.m[k * {size} + {column}] / {pivot}
                END),
                'log_det', swept.log_det + ln({pivot})),
            swept -> named_struct(
                'log_det', swept.log_det,
                'centre', array({", ".join(centre)}),
                'scatter', scatter,
                'precision', transform(swept.m, entry -> -entry))))[0]"""
