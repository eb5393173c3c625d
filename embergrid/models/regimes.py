"""Cluster cells into fire regimes by frequency, hotspot density and fire radiative power."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.models.examples import NotConvergedError, assemble_features
from embergrid.runtime import materialize_with_metrics

NUM_REGIMES = 5
MAX_ITERATIONS = 300

_FEATURE_EXPRS = {
    "frequency": "ln(active_days)",
    "density": "ln(hotspots_per_day)",
    "power": "ln(1 + greatest(avg_frp, 0))",
}


def assign_cell_regimes(
    daily: DataFrame, num_regimes: int = NUM_REGIMES, most_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Compute three seasonal features per active cell and assign a `regime` with k-means.

    Features are log-transformed and standardised for clustering. Regimes are numbered by ascending fire frequency.
    """
    season_stats = daily.groupBy("cell_id").agg(
        F.expr("count(*) AS active_days"),
        F.expr("sum(hotspot_count) / count(*) AS hotspots_per_day"),
        F.expr("sum(avg_frp * hotspot_count) / sum(hotspot_count) AS avg_frp"),
    )
    stat_exprs = {
        name: F.expr(f"array(avg({expr}), stddev_pop({expr}))")
        for name, expr in _FEATURE_EXPRS.items()
    }
    cells, metrics = materialize_with_metrics(season_stats, **stat_exprs)
    scaled_exprs = [
        f"({_FEATURE_EXPRS[name]} - {mean!r}D) / {stddev!r}D"
        for name, (mean, stddev) in sorted(metrics.items())
        if (stddev or 0) > 1e-12
    ]
    if not scaled_exprs:
        return cells.withColumn("regime", F.lit(0))

    features_df = cells.withColumn("features", assemble_features(scaled_exprs))
    model = KMeans(k=num_regimes, seed=1, maxIter=most_steps + 1, tol=1e-3).fit(
        features_df
    )
    if model.summary.numIter > most_steps:
        raise NotConvergedError(
            f"The regimes have not settled after {most_steps} steps"
        )
    centers = [tuple(center) for center in model.clusterCenters()]
    regime_ids = F.lit([sorted(centers).index(center) for center in centers])
    return model.transform(features_df).select(
        *cells.columns, F.get(regime_ids, "prediction").alias("regime")
    )
