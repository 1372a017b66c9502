"""Data quality checks that validate stored tables against the rules their writers should enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.aqi import ALERT_AQI, EPA_SCALE, MAX_AQI, AqiScale
from hazeline.functions.screening import (
    is_false_or_null,
    has_bad_value,
    has_valid_coordinates,
)
from hazeline.schemas import TABLE_SCHEMAS, enforce_schema
from hazeline.sources.catalog import load, load_scale


def count_violations(
    df: DataFrame, table_name: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Validate a table's schema, then count the rows that violate each rule in a single scan."""
    rule_summaries = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.count("*").alias("rows_checked"),
            F.count_if(rule).alias("violations"),
            F.min(F.when(F.col(rule), F.col("id"))).alias("first_id"),
        )
        for rule in rules
    ]
    flagged_df = enforce_schema(df, TABLE_SCHEMAS[table_name], table_name).withColumns(
        dict(rules)
    )
    return flagged_df.agg(F.array(*rule_summaries).alias("findings")).select(
        F.inline("findings")
    )


def audit_tables(
    readings_df: DataFrame, alerts_df: DataFrame, scale: AqiScale = EPA_SCALE
) -> DataFrame:
    """Return one row per table and rule, with the violation count and the lowest violating id."""
    value = F.col("value")
    common_rules = {
        "null_key": F.isnull("sensor_id") | F.isnull("pollutant") | F.isnull("ts"),
        "bad_position": (F.isnotnull("lat") | F.isnotnull("lon"))
        & is_false_or_null(has_valid_coordinates()),
    }
    level_matches_aqi = F.lit(False)
    for band in scale.bands:
        level_matches_aqi |= (F.col("level") == band.category) & value.between(
            band.aqi_lo, band.aqi_hi
        )
    alert_rules = {
        "bad_value": is_false_or_null(
            value.between(ALERT_AQI, MAX_AQI) & (F.rint(value) == value)
        ),
        "wrong_level": is_false_or_null(level_matches_aqi),
        "negative_latency": F.col("ingested_at") < F.col("ts"),
    }
    return count_violations(
        readings_df, "readings", {**common_rules, "bad_value": has_bad_value()}
    ).unionByName(
        count_violations(alerts_df, "alerts", {**common_rules, **alert_rules})
    )


def table_conformance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count and lowest violating id for each data quality rule on readings and alerts.

    Raises ``SchemaError`` if a table's columns differ from its declared schema.
    """
    return audit_tables(
        load(spark, data_dir, "readings"),
        load(spark, data_dir, "alerts"),
        load_scale(spark, data_dir),
    )
