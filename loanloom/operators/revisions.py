"""Track each customer's latest application form from feed messages that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.names import CUSTOMER_KEY, EVENT_KEY, LABEL_COL
from loanloom.operators.frames import pad
from loanloom.specs import APPLICATION

# Forms are ordered by submission time, with the higher event id winning ties.
_VERSION_COLUMNS = {"submitted_ts": "timestamp", EVENT_KEY: "bigint"}


def to_initial_revisions(applications_df: DataFrame) -> DataFrame:
    """Convert applications to the stored table's schema, marking them as unchanged by the feed.

    The schema includes every form column, even those missing from the source data.
    """
    return pad(applications_df, {**APPLICATION.columns, **_VERSION_COLUMNS}).withColumn(
        "change_kind", F.lit("kept")
    )


def get_latest_forms(feed_df: DataFrame) -> DataFrame:
    """Return the latest message per customer, using partial aggregation to reduce the shuffle."""
    message = F.struct(*feed_df.drop("received_ts").columns)
    latest_df = feed_df.groupBy(CUSTOMER_KEY).agg(
        F.max_by(message, F.struct(*_VERSION_COLUMNS)).alias("message")
    )
    return latest_df.select("message.*")


def get_earliest_forms(feed_df: DataFrame) -> DataFrame:
    """Return the earliest message per customer, with their latest non-null label as `outcome`."""
    message = F.struct(*feed_df.drop("received_ts").columns)
    version = F.struct(*_VERSION_COLUMNS)
    outcome = F.max_by(LABEL_COL, F.when(F.isnotnull(LABEL_COL), version)).alias(
        "outcome"
    )
    earliest_df = feed_df.groupBy(CUSTOMER_KEY).agg(
        F.min_by(message, version).alias("message"), outcome
    )
    return earliest_df.select("message.*", "outcome")


def reapply_feed_revisions(
    stored_df: DataFrame, applications_df: DataFrame
) -> DataFrame:
    """Reapply the feed revisions in `stored_df` to a new full load of applications."""
    base_df = to_initial_revisions(applications_df)
    forms_df = stored_df.filter(F.isnotnull(EVENT_KEY)).drop("change_kind")
    return (
        base_df.join(forms_df, CUSTOMER_KEY, "anti")
        .select(base_df.columns)
        .unionByName(filter_newer_forms(forms_df, base_df))
    )


def filter_newer_forms(forms_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the forms from `get_latest_forms` that are newer than the stored version, in the stored schema.

    A customer first inserted by the feed stays 'inserted' through later revisions, so the result does
    not depend on batch boundaries.
    """
    stored_versions_df = stored_df.groupBy(CUSTOMER_KEY).agg(
        F.struct(*(F.max(name).alias(name) for name in _VERSION_COLUMNS)).alias(
            "stored_version"
        ),
        F.bool_or(F.col("change_kind") != "inserted").alias("predates_feed"),
    )
    stored_version = F.col("stored_version")
    newer_df = (
        forms_df.join(stored_versions_df, CUSTOMER_KEY, "left")
        .filter(
            stored_version[EVENT_KEY].isNull()
            | (F.struct(*_VERSION_COLUMNS) > stored_version)
        )
        .withColumn(
            "change_kind",
            F.when(F.col("predates_feed"), "updated").otherwise("inserted"),
        )
    )
    return pad(newer_df, dict(stored_df.dtypes)).select(stored_df.columns)
