"""Fit, store and apply calibration maps from logged scores to observed toxic rates."""

from pyspark.sql import DataFrame, SparkSession

from barbwatch.operators.calibration import (
    STEPS_SCHEMA,
    fit_isotonic_calibration,
    apply_calibration,
)
from barbwatch.operators.prediction_log import (
    deduplicate_deliveries,
    get_valid_predictions,
    filter_valid_scores,
)
from barbwatch.sources.filesystem import require_input_outside_output
from barbwatch.sources.schemas import BIGINT, DOUBLE, STRING, build_schema
from barbwatch.sources.tables import read_validated, replace_table

_SCORE_COLUMN_TYPES = {"prediction_id": BIGINT, "run_name": STRING, "score": DOUBLE}


def fit_calibration_maps(spark: SparkSession, log_path: str, maps_path: str) -> None:
    """Fit a calibration map per classifier on labelled predictions, overwriting existing maps."""
    require_input_outside_output(spark, log_path, maps_path)
    predictions = read_validated(
        spark, log_path, build_schema(**_SCORE_COLUMN_TYPES, label=DOUBLE)
    )
    replace_table(
        fit_isotonic_calibration(get_valid_predictions(predictions)), maps_path
    )


def calibrate_scores(
    spark: SparkSession, log_path: str, maps_path: str, output_path: str
) -> DataFrame:
    """Write and return deduplicated predictions with valid scores, adding ``calibrated``."""
    for input_path in (log_path, maps_path):
        require_input_outside_output(spark, input_path, output_path)
    predictions = filter_valid_scores(
        read_validated(spark, log_path, build_schema(**_SCORE_COLUMN_TYPES))
    )
    maps = read_validated(spark, maps_path, STEPS_SCHEMA)
    replace_table(
        apply_calibration(
            deduplicate_deliveries(predictions, "run_name", "score"), maps
        ),
        output_path,
    )
    return spark.read.parquet(output_path)
