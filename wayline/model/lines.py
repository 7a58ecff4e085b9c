"""Table specs for the transit-line pipeline, from raw responses to the target table."""

from __future__ import annotations

from dataclasses import replace

from wayline.model.spec import (
    BIGINT,
    DATE,
    INT,
    NOW_UTC,
    STRING,
    TIMESTAMP,
    DayPartitioning,
    Field,
    TableSpec,
)

# Default source URL recorded on every extracted row. Jobs can override it.
SOURCE_SYSTEM = "http://transit.example/line/"

# Allowed transport types in the lines table.
TRANSPORT_TYPES = ("BUS", "TRAIN", "METRO", "BOAT", "TRAM")

# Maps line fields in the service's JSON payload to column names.
PAYLOAD_FIELDS = {
    "LineName": "line_name",
    "TransportType": "transport_type",
    "LinePublicNumber": "line_public_number",
    "DataOwnerCode": "data_owner_code",
    "DestinationName50": "destination_name_50",
    "LinePlanningNumber": "line_planning_number",
    "LineDirection": "line_direction",
}
LINE_VALUE_COLUMNS = list(PAYLOAD_FIELDS.values())

RUN_DATE = Field("ds", DATE, "Run date that the row belongs to.", required=True)
RUN_DATE_PARTITIONING = DayPartitioning("ds", "ds")

LINES = TableSpec(
    name="transit_lines",
    description="Public-transport lines, each with the values last delivered by the line service.",
    fields=(
        Field(
            "uuid_line",
            STRING,
            "Random id given to the row when it was extracted.",
            required=True,
        ),
        Field(
            "pk_line_id",
            STRING,
            "The service's id of the line; loads match on it.",
            required=True,
        ),
        Field("line_name", STRING, "What the operator calls the line."),
        Field(
            "transport_type",
            STRING,
            "Kind of vehicle; null if it is not a known one.",
            allowed=TRANSPORT_TYPES,
        ),
        Field(
            "line_public_number",
            STRING,
            "Number shown to travellers. Text: 7, 07 and N7 all differ.",
        ),
        Field(
            "data_owner_code",
            STRING,
            "Operator that supplies the line's data.",
            required=True,
        ),
        Field(
            "destination_name_50",
            STRING,
            "Where the line ends, as shown on the vehicle.",
        ),
        Field(
            "line_planning_number",
            STRING,
            "The operator's own route number, kept as text.",
            required=True,
        ),
        Field(
            "line_direction",
            BIGINT,
            "Which way along the route the line runs.",
            required=True,
        ),
        Field(
            "load_timestamp",
            TIMESTAMP,
            "When a load last touched the row (UTC).",
            default=NOW_UTC,
        ),
        Field(
            "source_system",
            STRING,
            "Address of the service that delivered the row.",
            required=True,
        ),
    ),
    key=("pk_line_id",),
    partitioning=DayPartitioning("load_timestamp", "load_date"),
    cluster_by=("line_public_number",),
    labels={"org_unit": "public_transport", "information_type": "transit_lines"},
)

RESPONSES = TableSpec(
    name="line_responses",
    description="Landed answers of the line service, one per fetch. Rows with one response_id are copies.",
    fields=(
        Field("response_id", BIGINT, "Id of the fetch.", required=True),
        RUN_DATE,
        Field("url", STRING, "Page that was fetched.", required=True),
        Field("http_status", INT, "Status of the answer; null if the fetch timed out."),
        Field("fetched_at", TIMESTAMP, "When the answer arrived (UTC).", required=True),
        Field(
            "body",
            STRING,
            "The answer as received: when good, a JSON object from line id to fields.",
        ),
    ),
    key=("response_id",),
)

STAGED_LINES = TableSpec(
    name="line_staging",
    description="Flattened lines per run date, before they are checked and merged.",
    fields=(
        *(column for column in LINES.fields if column.name != "load_timestamp"),
        RUN_DATE,
    ),
    key=("uuid_line",),
    partitioning=RUN_DATE_PARTITIONING,
)

STAGING_TABLE = replace(
    STAGED_LINES,
    name="line_staging_table",
    description="Lines ready to merge: the destination's columns, per run date.",
    fields=(*LINES.fields, RUN_DATE),
)

STAGING_QUARANTINE = replace(
    STAGED_LINES,
    name="line_staging_quarantine",
    description="Staged lines that were kept out of the merge.",
    fields=(
        *STAGED_LINES.optional_fields(),
        Field("copies", BIGINT, "How often the row was staged.", required=True),
        Field("verdict", STRING, "Why the row was kept out.", required=True),
    ),
)

UNLOADABLE_LINES = replace(
    STAGING_QUARANTINE,
    name="line_files_quarantine",
    description="Lines in dated files that the staging table's schema refused.",
)

RESPONSE_QUARANTINE = TableSpec(
    name="line_quarantine",
    description="Responses and line entries that the load refused, kept for repair and replay.",
    fields=(
        RESPONSES["response_id"],
        Field(
            "pk_line_id",
            STRING,
            "The refused line; null when the whole response was refused.",
        ),
        RUN_DATE,
        RESPONSES["url"],
        Field(
            "reason",
            STRING,
            "First rule that the response or entry broke.",
            required=True,
        ),
        Field("raw_text", STRING, "The refused body, or the refused entry's value."),
    ),
    key=("response_id", "pk_line_id"),
    partitioning=RUN_DATE_PARTITIONING,
)

REPAIRS = TableSpec(
    name="line_repairs",
    description="Entries corrected by hand after the load refused them. They are unchecked.",
    fields=(
        Field(
            "repair_id",
            BIGINT,
            "Id of the repair; later ones have greater ids.",
            required=True,
        ),
        RESPONSES["response_id"],
        LINES["pk_line_id"],
        Field(
            "corrected_json",
            STRING,
            "The entry's whole value anew, as the service should have sent it.",
        ),
    ),
    key=("repair_id",),
)

REPAIR_OUTCOMES = TableSpec(
    name="line_repair_outcomes",
    description="What became of each repair when it was last replayed.",
    fields=(
        *REPAIRS.fields[:3],
        Field(
            "outcome",
            STRING,
            "'merged', or the first reason why it was not.",
            required=True,
        ),
        Field("replayed_at", TIMESTAMP, "Time of that replay (UTC).", required=True),
    ),
    key=REPAIRS.key,
)

RUN_AUDIT = TableSpec(
    name="line_runs",
    description="What each daily run did.",
    fields=(
        RUN_DATE,
        Field(
            "status",
            STRING,
            "'loaded', or 'skipped' when no response was usable.",
            required=True,
        ),
        Field("extracted", BIGINT, "Entries in the usable responses.", required=True),
        Field("rejected", BIGINT, "Entries that were quarantined.", required=True),
        Field(
            "staged",
            BIGINT,
            "Different lines among the accepted entries.",
            required=True,
        ),
        Field(
            "inserted", BIGINT, "Lines that were new to the destination.", required=True
        ),
        Field(
            "updated",
            BIGINT,
            "Destination rows that took staged values.",
            required=True,
        ),
        Field("retained", BIGINT, "Destination rows left as they were.", required=True),
        Field(
            "total_rows",
            BIGINT,
            "Size of the destination after the run.",
            required=True,
        ),
    ),
    key=("ds",),
)
