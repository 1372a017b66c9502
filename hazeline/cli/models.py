"""CLI commands that train models on historical readings, save them and output their results."""

from datetime import UTC, date, datetime, time

from pyspark.sql import SparkSession

from hazeline.cli.commands import (
    DESTINATION_OPTION,
    OUTPUT_OPTION,
    READINGS_OPTION,
    ROWS_OPTION,
    command,
    deliver,
    option,
    print_metrics,
)
from hazeline.plans.models.calibration import calibrate
from hazeline.plans.models.day_shapes import cluster_diurnal_profiles
from hazeline.plans.models.fault_scores import score_stations
from hazeline.plans.models.forecasting import (
    TRAIN_CUTOFF,
    forecast_from_latest_hour,
    forecast_next_hour,
    warn_of_breaches,
)
from hazeline.plans.models.linear import LinearModel
from hazeline.sources.catalog import open_validated_table, replace_table

PREDICTORS = {"next-hour": forecast_next_hour, "breach": warn_of_breaches}


def _parse_utc_date(day: str) -> datetime:
    return datetime.combine(date.fromisoformat(day), time(), UTC)


MODEL_OPTION = option("model", "the JSON file for the model")
TRAIN_BEFORE_OPTION = option(
    "--train-before",
    f"the first held-out day (default: {TRAIN_CUTOFF:%Y-%m-%d})",
    _parse_utc_date,
    default=TRAIN_CUTOFF,
)


@command(
    option("subject", "what to predict", choices=PREDICTORS),
    READINGS_OPTION,
    MODEL_OPTION,
    TRAIN_BEFORE_OPTION,
    ROWS_OPTION,
    OUTPUT_OPTION,
)
def train(
    spark: SparkSession,
    subject: str,
    readings: str,
    model: str,
    train_before: datetime,
    rows: int,
    output: str | None,
) -> None:
    """Train a model to predict the next hour's mean or an upcoming breach, and evaluate it on the holdout set."""
    evaluation = PREDICTORS[subject](
        open_validated_table(spark, readings, "readings"), model, train_before
    )
    print_metrics(evaluation.quality)
    deliver(evaluation.rows, rows, output)


@command(
    READINGS_OPTION,
    option("next_hour", "a trained model"),
    option("breach", "a trained model"),
    ROWS_OPTION,
    OUTPUT_OPTION,
)
def outlook(
    spark: SparkSession,
    readings: str,
    next_hour: str,
    breach: str,
    rows: int,
    output: str | None,
) -> None:
    """Apply saved models to each sensor's latest hour to produce a forecast and breach probability."""
    models = (LinearModel.load(spark, path) for path in (next_hour, breach))
    deliver(
        forecast_from_latest_hour(
            open_validated_table(spark, readings, "readings"), *models
        ),
        rows,
        output,
    )


@command(READINGS_OPTION, DESTINATION_OPTION, TRAIN_BEFORE_OPTION)
def fit_corrections(
    spark: SparkSession, readings: str, destination: str, train_before: datetime
) -> None:
    """Fit and save a calibration for each low-cost sensor collocated with a reference monitor."""
    corrections_df = calibrate(
        open_validated_table(spark, readings, "readings"), train_before
    )
    print_metrics({"rows_written": replace_table(corrections_df, destination)})


@command(
    READINGS_OPTION,
    option("shapes", "the table for the groups' mean shapes"),
    ROWS_OPTION,
    OUTPUT_OPTION,
)
def group_sensors(
    spark: SparkSession, readings: str, shapes: str, rows: int, output: str | None
) -> None:
    """Cluster sensors by diurnal profile."""
    deliver(
        cluster_diurnal_profiles(
            open_validated_table(spark, readings, "readings"), shapes
        ),
        rows,
        output,
    )


@command(READINGS_OPTION, MODEL_OPTION, ROWS_OPTION, OUTPUT_OPTION)
def find_faults(
    spark: SparkSession, readings: str, model: str, rows: int, output: str | None
) -> None:
    """Rank stations by fault score, most anomalous first."""
    deliver(
        score_stations(
            open_validated_table(spark, readings, "readings"), model
        ).orderBy("rank"),
        rows,
        output,
    )
