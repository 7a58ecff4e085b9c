"""Table specs: columns, constraints, documentation and storage layout."""

from wayline.model.lines import LINES, REPAIRS, RESPONSES, STAGED_LINES
from wayline.model.rides import BOOKING_FEED, RIDE_MODEL, TRIP_FEED, USER_FEED

# Input tables that jobs look for in a data directory.
INPUT_TABLES = (
    RESPONSES,
    STAGED_LINES,
    LINES,
    REPAIRS,
    *RIDE_MODEL.values(),
    USER_FEED,
    TRIP_FEED,
    BOOKING_FEED,
)
