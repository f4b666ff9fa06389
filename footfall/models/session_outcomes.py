"""Predict a session's duration and add-to-cart probability as of its first second.

Features are smoothed target encodings: the label's deviation from its mean per user, and per category and opening
action, shrunk towards zero when history is sparse. Training sessions use leave-one-out encoding.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from footfall.functions.clock import start_of_day, add_seconds
from footfall.functions.sessions import session_duration
from footfall.operators.gaps import gap_session_table
from footfall.operators.joins import join_lookup
from footfall.schema import CART_ADD, DEFAULT_GAP, END, SESSION_KEYS, START
from footfall.sources.scratch import checkpoint_rows

# Feature name -> (grouping keys, prior count). A group with that many sessions has its deviation shrunk by half.
_HISTORY_FEATURES = {
    "user_history": (["user_id"], 4),
    "opening_history": (["category", "opening_action"], 20),
}
_REGULARISATION = 1e-3
_MIN_PROBABILITY = 1e-4


def predict_session_duration(
    events: DataFrame, cutoff: date, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Return sessions from ``cutoff`` onwards with their actual ``session_duration`` and ``predicted_seconds``."""
    train_df, test_df, label_mean, label_varies = _build_train_test_sets(
        events, log(session_duration()), cutoff, gap
    )
    if label_varies:
        predictions = (
            LinearRegression(regParam=_REGULARISATION, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
    else:
        predictions = test_df.withColumn("prediction", lit(label_mean))
    predicted_seconds = greatest(exp("prediction"), lit(1.0)).alias("predicted_seconds")
    return predictions.select(
        *SESSION_KEYS,
        START,
        session_duration().alias("session_duration"),
        predicted_seconds,
    )


def predict_session_cart(
    events: DataFrame, cutoff: date, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Return sessions from ``cutoff`` on with ``carted`` (cart add after the first second) and its ``probability``."""
    train_df, test_df, label_mean, label_varies = _build_train_test_sets(
        events, col("carted").cast("double"), cutoff, gap
    )
    probability = lit(label_mean)
    if label_varies:
        test_df = (
            LogisticRegression(regParam=_REGULARISATION, tol=1e-4)
            .fit(train_df)
            .transform(test_df)
        )
        probability = vector_to_array(col("probability"))[1]
    clipped = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return test_df.select(*SESSION_KEYS, START, "carted", clipped.alias("probability"))


def _build_train_test_sets(
    events: DataFrame, label: Column, cutoff: date, gap: int
) -> tuple[DataFrame, DataFrame, float, bool]:
    """Return the training set, the test set, the mean training label, and whether the training label varies."""
    # A session ending within the gap of the cutoff may continue past it, so its label is unknown at training time.
    is_complete = add_seconds(END, gap) < start_of_day(cutoff)
    sessions = checkpoint_rows(
        _sessions(events, gap).withColumn("label", when(is_complete, label))
    )
    label_mean, label_varies = sessions.select(
        zeroifnull(avg("label")), F.min("label") < F.max("label")
    ).first()

    deviation = col("label") - label_mean
    features_df = sessions
    for name, (keys, prior_count) in _HISTORY_FEATURES.items():
        history = sessions.groupBy(*keys).agg(
            F.sum(deviation).alias("total"), count("label").alias("known")
        )
        leave_one_out_sum = zeroifnull("total") - zeroifnull(deviation)
        leave_one_out_count = col("known") - isnotnull("label").cast("int")
        features_df = join_lookup(features_df, history, keys).withColumn(
            name, leave_one_out_sum / (leave_one_out_count + prior_count)
        )
        features_df = features_df.drop("total", "known")
    features_df = checkpoint_rows(
        features_df.withColumn("features", array_to_vector(array(*_HISTORY_FEATURES)))
    )
    return (
        features_df.dropna(subset=["label"]),
        features_df.filter(col(START) >= start_of_day(cutoff)),
        label_mean,
        bool(label_varies),
    )


def _sessions(events: DataFrame, gap: int) -> DataFrame:
    enriched_events = events.withColumns(
        {
            "last_cart": when(col("event_type") == CART_ADD, col("event_time")),
            "opening": struct(
                "event_time", coalesce("event_type", lit("")).alias("action")
            ),
        }
    )
    return gap_session_table(
        enriched_events, gap=gap, folds={"last_cart": F.max, "opening": F.min}
    ).select(
        *SESSION_KEYS,
        START,
        END,
        col("opening.action").alias("opening_action"),
        coalesce(col("last_cart") > col(START), lit(False)).alias("carted"),
    )
