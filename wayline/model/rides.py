"""Ride-share data model: users, trips, steps, bookings and their change feeds."""

from __future__ import annotations

from wayline.model.spec import (
    BIGINT,
    BOOLEAN,
    DATE,
    STRING,
    TIMESTAMP,
    DayPartitioning,
    Field,
    TableSpec,
)

CONFIRMATIONS = ("phone_confirmed", "email_confirmed", "identity_document_confirmed")

# Allowed levels for each user travel preference. All preferences default to 2.
PREFERENCE_LEVELS = {
    "discussion": (1, 2, 3),
    "music": (1, 2, 3),
    "smoking": (1, 2, 3),
    "animal": (1, 2, 3),
    "vaccinal_pass": (1, 2),
}


def level_column(preference: str) -> str:
    return f"{preference}_preference_level"


def _confirmation_field(name: str, subject: str) -> Field:
    return Field(
        name,
        BOOLEAN,
        f"Whether the user's {subject} was verified.",
        required=True,
        default="false",
    )


def _level(preference: str, description: str) -> Field:
    return Field(
        level_column(preference),
        BIGINT,
        description,
        required=True,
        default="2",
        allowed=PREFERENCE_LEVELS[preference],
    )


def _point_field(name: str, event: str) -> Field:
    return Field(
        name, STRING, f"Where {event}: a GeoJSON point, latitude first.", required=True
    )


def _lifecycle_fields(entity: str) -> tuple[Field, ...]:
    return (
        Field(
            "created_at_date",
            TIMESTAMP,
            f"When the {entity} was created (UTC).",
            required=True,
        ),
        Field(
            "last_updated_at_date",
            TIMESTAMP,
            "Latest change; starts out as the creation time.",
            required=True,
        ),
        Field(
            "deleted_at_date",
            TIMESTAMP,
            f"When the {entity} was soft-deleted; null while it is live.",
        ),
    )


USERS = TableSpec(
    name="ride_users",
    description="Accounts. Publishing a trip makes a user a driver; booking one makes them a passenger.",
    fields=(
        Field("pk_user_id", BIGINT, "Id of the account.", required=True),
        Field("first_name", STRING, "Given name.", required=True),
        Field("last_name", STRING, "Family name.", required=True),
        Field("email", STRING, "Email address, as typed.", required=True),
        Field("birthdate", DATE, "Day of birth, as entered.", required=True),
        Field("phone", STRING, "Phone number, as typed.", required=True),
        Field("gender", STRING, "Gender, if the user gave one."),
        Field(
            "profile_picture", STRING, "Path of the profile picture, if there is one."
        ),
        _confirmation_field("phone_confirmed", "phone number"),
        _confirmation_field("email_confirmed", "email address"),
        _confirmation_field("identity_document_confirmed", "identity document"),
        Field("minibio", STRING, "A few words by the user about themselves."),
        _level("discussion", "Conversation, from 1 (talkative) to 3 (quiet)."),
        _level("music", "Music in the car, from 1 (always) to 3 (never)."),
        _level("smoking", "Smokers, from 1 (welcome) to 3 (not welcome)."),
        _level("animal", "Pets, from 1 (welcome) to 3 (not welcome)."),
        _level(
            "vaccinal_pass", "1 if the user will show a vaccination pass, 2 if not."
        ),
        *_lifecycle_fields("account"),
    ),
    key=("pk_user_id",),
    partitioning=DayPartitioning("created_at_date", "created_day"),
    cluster_by=CONFIRMATIONS,
)

TRIPS = TableSpec(
    name="trips",
    description="Offers to drive from one place to another. Each is made of at least one step.",
    fields=(
        Field("pk_trip_id", BIGINT, "Id of the trip.", required=True),
        Field(
            "fk_driver_id",
            BIGINT,
            "User who published the trip.",
            required=True,
            parent="ride_users",
        ),
        Field(
            "departure_display_name",
            STRING,
            "Town where the trip starts.",
            required=True,
        ),
        Field(
            "departure_country", STRING, "Country where the trip starts.", required=True
        ),
        _point_field("departure_gps_coordinate", "the trip starts"),
        Field("departure_date", DATE, "Day on which the trip leaves.", required=True),
        Field(
            "departure_time",
            STRING,
            "Time at which the trip leaves, as HH:mm:ss.",
            required=True,
        ),
        Field(
            "arrival_display_name", STRING, "Town where the trip ends.", required=True
        ),
        Field("arrival_country", STRING, "Country where the trip ends.", required=True),
        _point_field("arrival_gps_coordinate", "the trip ends"),
        Field(
            "favourite_route",
            STRING,
            "Roads that the driver means to take.",
            required=True,
        ),
        Field("number_of_seats", BIGINT, "Seats on offer.", required=True),
        Field(
            "booking_without_approval",
            BOOLEAN,
            "Whether bookings skip the driver's approval.",
            required=True,
        ),
        Field(
            "price_per_seat",
            BIGINT,
            "Price of a seat for the whole way, in whole units.",
            required=True,
        ),
        Field(
            "return_trip",
            BOOLEAN,
            "Whether the driver means to drive back.",
            required=True,
        ),
        Field(
            "insured_trip",
            BOOLEAN,
            "Whether the driver took out insurance.",
            required=True,
        ),
        Field("additional_information", STRING, "The driver's note to passengers."),
        *_lifecycle_fields("offer"),
    ),
    key=("pk_trip_id",),
    partitioning=DayPartitioning("departure_date", "departure_date"),
    cluster_by=("departure_country",),
)

STEPS = TableSpec(
    name="trip_steps",
    description="The legs of trips. A trip without stops has exactly one.",
    fields=(
        Field(
            "pk_step_id",
            BIGINT,
            "Id of the step. Ids do not give the travel order.",
            required=True,
        ),
        Field(
            "fk_trip_id",
            BIGINT,
            "Trip that the step is part of.",
            required=True,
            parent="trips",
        ),
        _point_field("departure_gps_coordinate", "the step starts"),
        _point_field("arrival_gps_coordinate", "the step ends"),
        Field(
            "price_per_seat",
            BIGINT,
            "Price of a seat on this step, in whole units.",
            required=True,
        ),
    ),
    key=("pk_step_id",),
    cluster_by=("fk_trip_id",),
)

BOOKINGS = TableSpec(
    name="bookings",
    description="Seats that one passenger reserved on one step of one trip.",
    fields=(
        Field("pk_booking_id", BIGINT, "Id of the booking.", required=True),
        Field(
            "fk_trip_id", BIGINT, "Trip that was booked.", required=True, parent="trips"
        ),
        Field(
            "fk_step_id",
            BIGINT,
            "Step that was booked.",
            required=True,
            parent="trip_steps",
        ),
        Field(
            "fk_passenger_id",
            BIGINT,
            "User who booked.",
            required=True,
            parent="ride_users",
        ),
        Field("number_of_seats", BIGINT, "Seats reserved.", required=True),
        Field(
            "total_price",
            BIGINT,
            "Amount due: the step's seat price for every reserved seat.",
            required=True,
        ),
    ),
    key=("pk_booking_id",),
    cluster_by=("fk_trip_id",),
)

RIDE_MODEL = {spec.name: spec for spec in (USERS, TRIPS, STEPS, BOOKINGS)}


def _build_feed_spec(name: str, table: TableSpec) -> TableSpec:
    return TableSpec(
        name=name,
        description=f"Unchecked rows delivered for {table.name}. Any of that table's columns may be null.",
        fields=(
            Field(
                "feed_id",
                BIGINT,
                "Id of the delivery; later deliveries of a key have greater ids.",
                required=True,
            ),
            Field(
                "received_at",
                TIMESTAMP,
                "When the row was delivered (UTC).",
                required=True,
            ),
            *table.optional_fields(),
        ),
        key=("feed_id",),
    )


USER_FEED = _build_feed_spec("user_feed", USERS)
TRIP_FEED = _build_feed_spec("trip_feed", TRIPS)
BOOKING_FEED = _build_feed_spec("booking_feed", BOOKINGS)

BOOKING_OUTCOMES = TableSpec(
    name="booking_feed_outcomes",
    description="What became of each delivered booking when it was first judged.",
    fields=(
        BOOKING_FEED["feed_id"],
        Field(
            "outcome",
            STRING,
            "'appended', or the first rule that the row broke.",
            required=True,
        ),
    ),
    key=BOOKING_FEED.key,
)


def build_quarantine_spec(feed: TableSpec) -> TableSpec:
    """Build the quarantine table spec for a feed's rejected rows, partitioned by the day received."""
    return TableSpec(
        name=f"{feed.name}_quarantine",
        description=f"Rows of {feed.name} that were refused.",
        fields=(
            *feed.fields,
            Field("reason", STRING, "First rule that the row broke.", required=True),
        ),
        key=feed.key,
        partitioning=DayPartitioning("received_at", "received_day"),
    )
