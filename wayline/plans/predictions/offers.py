"""Trip-level and user-level predictions: suggested price, booking probability and driver propensity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    dayofweek,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    trim,
    when,
)

from wayline.functions.dates import age_in_years, cast_to_date, timestamp_literal
from wayline.functions.geo import distance_km, with_points
from wayline.model.rides import (
    BOOKINGS,
    CONFIRMATIONS,
    PREFERENCE_LEVELS,
    USERS,
    level_column,
)
from wayline.operators.skew import skew_aware_join
from wayline.plans.predictions.learning import fit_and_predict
from wayline.session import repartition_if_small
from wayline.sources.rides import (
    key_by_user,
    is_live,
    read_live_trips,
    count_trips_per_user,
)
from wayline.sources.tables import read_table

_CAR_SEATS = 8
_PLAUSIBLE_AGES = (16, 100)


def _add_points_and_distance(trips: DataFrame) -> DataFrame:
    return with_points(repartition_if_small(trips)).withColumn(
        "km", distance_km(col("departure"), col("arrival"))
    )


def _offer_features() -> dict[str, Column]:
    """Return the trip features available before the driver sets a price."""
    return {
        "country": col("departure_country"),
        "crosses_border": col("departure_country") != col("arrival_country"),
        "weekday": dayofweek("departure_date").cast("string"),
        "seats": least(greatest("number_of_seats", lit(0)), lit(_CAR_SEATS + 1)).cast(
            "string"
        ),
        "without_approval": col("booking_without_approval"),
        "insured": col("insured_trip"),
        "returns": col("return_trip"),
    }


def _profile_features() -> dict[str, Column]:
    """Return features describing a user's profile completeness and verification status."""
    return {
        **{flag: col(flag) for flag in CONFIRMATIONS},
        "has_picture": col("profile_picture").isNotNull(),
        "has_biography": coalesce(trim("minibio") != "", lit(False)),
    }


def price_suggestion(
    spark: SparkSession, data_dir: str, split: date = date(2022, 11, 1)
) -> DataFrame:
    """Suggest a seat price for each trip published on or after `split`, training on earlier trips.

    The model is linear in log price, so feature effects are multiplicative
    and mistyped prices have little influence.
    """
    priced_trips = _add_points_and_distance(
        read_live_trips(spark, data_dir).filter(col("price_per_seat") > 0)
    ).filter(col("km").isNotNull())
    log_km = log1p("km")
    predictions = fit_and_predict(
        priced_trips,
        keep=["pk_trip_id", "price_per_seat"],
        features=_offer_features()
        | {"log_km": log_km, "log_km_squared": log_km * log_km},
        label=log("price_per_seat"),
        is_past=col("created_at_date") < timestamp_literal(split),
        family="gaussian",
    )
    return predictions.select(
        "pk_trip_id",
        col("price_per_seat").alias("actual_price"),
        exp("prediction").alias("suggested_price"),
    )


def trip_booking_probability(
    spark: SparkSession,
    data_dir: str,
    split: date = date(2022, 11, 1),
    last: date = date(2022, 12, 31),
) -> DataFrame:
    """Predict booking probability for live trips departing from `split` through `last`, training on earlier trips."""
    trips = read_live_trips(spark, data_dir).filter(col("departure_date") <= last)
    booked_trips = read_table(spark, data_dir, BOOKINGS).selectExpr(
        "fk_trip_id AS pk_trip_id", "true AS was_booked"
    )
    profile_features = _profile_features()
    drivers = key_by_user(
        read_table(spark, data_dir, USERS).withColumns(profile_features),
        "fk_driver_id",
        *profile_features,
    )
    labelled = _add_points_and_distance(trips).join(
        booked_trips.distinct(), "pk_trip_id", "left"
    )
    labelled = skew_aware_join(
        labelled, drivers, ["fk_driver_id"], "left", keys_from=trips
    )

    has_price_and_distance = col("km").isNotNull() & (col("price_per_seat") > 0)
    lead_days = greatest(
        date_diff("departure_date", cast_to_date("created_at_date")), lit(0)
    )
    features = _offer_features() | {name: col(name) for name in profile_features}
    features |= {
        "price_unknown": ~has_price_and_distance,
        "log_price_per_km": when(
            has_price_and_distance, log(col("price_per_seat") / (col("km") + 1))
        ),
        "log_km": when(has_price_and_distance, log1p("km")),
        "log_lead_days": log1p(lead_days),
    }
    predictions = fit_and_predict(
        labelled.fillna({"was_booked": False}),
        keep=["pk_trip_id", "was_booked"],
        features=features,
        label=col("was_booked"),
        is_past=col("departure_date") < split,
        family="binomial",
    )
    return predictions.withColumnRenamed("prediction", "probability")


def driver_propensity(
    spark: SparkSession, data_dir: str, split: date = date(2022, 7, 1)
) -> DataFrame:
    """Predict how likely each live user who signed up on or after `split` is to drive, training on earlier users.

    Names, gender and IDs are deliberately excluded from the features.
    """
    users = read_table(spark, data_dir, USERS).filter(is_live())
    users = users.join(count_trips_per_user(spark, data_dir), "pk_user_id", "left")
    age = age_in_years(cast_to_date("created_at_date"), col("birthdate"))
    features = _profile_features()
    features["age_decade"] = when(
        age.between(*_PLAUSIBLE_AGES), floor(age / 10).cast("string")
    )
    for preference, levels in PREFERENCE_LEVELS.items():
        level = col(level_column(preference))
        features[preference] = when(level.isin(*levels), level.cast("string"))
    predictions = fit_and_predict(
        users.withColumn("is_driver", col("num_trips").isNotNull()),
        keep=["pk_user_id", "is_driver"],
        features=features,
        label=col("is_driver"),
        is_past=col("created_at_date") < timestamp_literal(split),
        family="binomial",
    )
    return predictions.withColumnRenamed("prediction", "score")
