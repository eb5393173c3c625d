"""Evaluate predictions against observed outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions.geo import clamp
from embergrid.operators import forecasts
from embergrid.operators.features import (
    combine_daily_features,
    daily_features,
    get_target_dates,
)
from embergrid.operators.grid import Grid
from embergrid.operators.neighborhood import exposed_cells, with_burning_neighbors
from embergrid.operators.running import with_exclusive_prefix_sum
from embergrid.operators.scoring import round_score, score_cells
from embergrid.operators.weather import region_daily_weather
from embergrid.runtime import materialize

# A day's prediction is made at 06:00 on the next day.
CUTOFF_HOURS = 30
ALL_REGIONS = 0


def with_outcome(cells: DataFrame, daily: DataFrame) -> DataFrame:
    """Add each cell's `next_hotspot_count` and `actual_fire_next_day` label for its `target_date`."""
    next_counts = daily.selectExpr(
        "date AS target_date", "cell_id", "hotspot_count AS next_hotspot_count"
    )
    return (
        cells.join(next_counts, ["cell_id", "target_date"], "left")
        .fillna(0, "next_hotspot_count")
        .withColumn("actual_fire_next_day", F.expr("int(next_hotspot_count > 0)"))
    )


def backtest(predictions: DataFrame, daily: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the confusion matrix per date and region. Fires in inactive (and so unscored) cells lower recall."""
    actuals = (
        daily.selectExpr(
            "date AS target_date", "cell_id", "region_id", "true AS burned"
        )
        .join(F.broadcast(targets), "target_date")
        .drop("target_date")
    )
    predicted_labels = predictions.selectExpr(
        "date", "cell_id", "region_id", "predicted_fire_next_day AS label"
    )
    return (
        predicted_labels.join(actuals, ["cell_id", "date", "region_id"], "full")
        .groupBy("date", "region_id")
        .agg(
            F.expr("count_if(label = 1 AND burned) AS true_pos"),
            F.expr("count_if(label = 1 AND burned IS NULL) AS false_pos"),
            F.expr("count_if(label = 0 AND burned) AS false_neg"),
            F.expr("count_if(label = 0 AND burned IS NULL) AS true_neg"),
            F.expr("count_if(label IS NULL) AS unscored_fires"),
        )
        .selectExpr(
            "*",
            "try_divide(true_pos, true_pos + false_pos) AS precision",
            "try_divide(true_pos, true_pos + false_neg + unscored_fires) AS recall",
        )
    )


def sweep_thresholds(outcomes: DataFrame, max_threshold: int = 100) -> DataFrame:
    """Compute the confusion matrix for every integer threshold from 0 to `max_threshold`.

    Rows are first bucketed by the highest threshold they meet, so the sweep runs over that histogram.
    """
    bucket = F.floor(clamp(round_score("score"), -1, max_threshold))
    histogram = outcomes.groupBy(bucket.alias("reached")).agg(*_label_counts())
    zero_counts = outcomes.sparkSession.sql(
        "SELECT -1 AS reached, 0 AS positives, 0 AS negatives"
    )
    return (
        histogram.union(zero_counts)
        .selectExpr("*", f"explode(sequence(0, {max_threshold})) AS threshold")
        .groupBy("threshold")
        .agg(
            F.expr("sum(IF(reached >= threshold, positives, 0)) AS true_pos"),
            F.expr("sum(IF(reached >= threshold, negatives, 0)) AS false_pos"),
            F.expr("sum(IF(reached < threshold, positives, 0)) AS false_neg"),
            F.expr("sum(IF(reached < threshold, negatives, 0)) AS true_neg"),
        )
        .selectExpr(
            "*",
            "try_divide(true_pos, true_pos + false_pos) AS precision",
            "try_divide(true_pos, true_pos + false_neg) AS recall",
            "try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg) AS f1",
        )
    )


def compute_auc(outcomes: DataFrame, score_col: str = "score") -> DataFrame:
    """Compute the exact ROC AUC per region and overall (as region 0). Ties count as 0.5.

    Pairs are counted with a cumulative sum of the negatives below each distinct score, avoiding a cross join.
    """
    expanded = outcomes.withColumn(
        "region_id", F.expr(f"explode(array(region_id, {ALL_REGIONS}))")
    )
    scores = materialize(
        expanded.groupBy("region_id", round_score(score_col).alias("score")).agg(
            *_label_counts()
        )
    )
    # Bucket on a log scale so the long tail of scores needs few buckets.
    bucket = F.expr("floor(least(signum(score) * log1p(abs(score)), 1000) * 256)")
    ranked = with_exclusive_prefix_sum(
        scores, "beaten", "negatives", "score", bucket, within=["region_id"]
    )
    return (
        ranked.groupBy("region_id")
        .agg(
            F.expr("sum(positives * (beaten + negatives / 2)) AS wins"),
            F.expr("sum(positives) AS positives"),
            F.expr("sum(negatives) AS negatives"),
        )
        .selectExpr(
            "region_id",
            "positives",
            "negatives",
            "try_divide(wins, double(positives) * negatives) AS auc",
        )
    )


def aggregate_daily_by_arrival(gridded_hotspots: DataFrame) -> DataFrame:
    """Aggregate daily features, split by whether hotspots arrived by their date's cutoff (`is_known`)."""
    return daily_features(
        gridded_hotspots, by=[(F.col("landed_at") <= _cutoff()).alias("is_known")]
    )


def get_weather_as_of_cutoff(
    sites: DataFrame, responses: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the weather per region and target date, using only forecasts fetched by the prediction cutoff."""
    # An hour's local date depends on its latest fetch, but is always within one day of its UTC date.
    cutoffs = targets.select(
        "target_date",
        _cutoff().alias("cutoff"),
        F.expr(
            "explode(sequence(date_sub(target_date, 1), date_add(target_date, 1))) AS utc_day"
        ),
    )
    hourly = forecasts.with_local_date(forecasts.forecast_hours(responses)).withColumn(
        "utc_day", F.to_date("start_utc")
    )
    known = (
        hourly.join(F.broadcast(cutoffs), "utc_day")
        .filter("fetched_at <= cutoff")
        .drop("utc_day", "cutoff")
    )
    return region_daily_weather(
        sites,
        forecasts.newest_per_hour(known, "target_date").filter("date = target_date"),
    )


def replay_as_of_cutoff(
    by_arrival: DataFrame, grid: Grid, sites: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each prediction's final score alongside its point-in-time score as of the cutoff.

    `by_arrival` is the materialized output of `aggregate_daily_by_arrival`; `sites` and `responses` are the
    regional weather sites and forecast responses.
    """
    targets = get_target_dates(by_arrival)
    known_cells = exposed_cells(by_arrival.filter("is_known"), grid)
    known = score_cells(
        known_cells, targets, get_weather_as_of_cutoff(sites, responses, targets)
    ).drop("target_date")
    final_cells = with_burning_neighbors(combine_daily_features(by_arrival), grid)
    final = score_cells(
        final_cells,
        targets,
        region_daily_weather(sites, forecasts.get_latest_hourly_forecasts(responses)),
    )
    final = final.selectExpr("date", "cell_id", "target_date", "score AS final_score")
    return final.join(known, ["date", "cell_id"], "left").selectExpr(
        "date",
        "cell_id",
        "target_date",
        "coalesce(hotspot_count, 0) AS known_hotspot_count",
        "coalesce(burning_neighbors, 0) AS known_burning_neighbors",
        "score AS known_score",
        "coalesce(predicted_fire_next_day, 0) AS known_label",
        "final_score",
    )


def _cutoff() -> Column:
    return F.expr(f"timestampadd(HOUR, {CUTOFF_HOURS}, CAST(date AS timestamp_ntz))")


def _label_counts() -> list[Column]:
    return [
        F.expr("count_if(actual_fire_next_day = 1) AS positives"),
        F.expr("count_if(actual_fire_next_day = 0) AS negatives"),
    ]
