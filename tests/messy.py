"""Synthetic tables with far more data quality issues than real data.

Values are drawn from small pools, so ties, duplicates and orphaned foreign keys are common.
Every table is skewed, with one hot key accounting for about a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from tests.support import (
    booking,
    make_line_entry,
    line,
    make_point_json,
    repair,
    response,
    step,
    trip,
    user,
)
from wayline.model import rides

USERS = 900
TRIPS = 1200
STEPS = 1500
BOOKINGS = 1800
FEED_ROWS = 1200

# Synthetic payloads that are deliberately malformed.
INVALID_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html></html>",
    '{"A": {"LineName": "cut',
    '{"A": {}} trailing',
    "{'A': {}}",
]
INVALID_POINTS = [
    "",
    "unknown",
    '{"type": "point", "coordinates": [50, 4]}',
    '{"type": "Point", "coordinates": [91, 4]}',
    '{"type": "Point", "coordinates": [50, 4, 0]}',
    '{"type": "Point", "coordinates": ["50", "4"]}',
    '{"type": "Point", "coordinates": [50, 4]',
]
POINTS = [
    make_point_json(50, 4),
    '{"coordinates":[50.00,4.0],"type":"Point"}',
    '{\n "type" : "Point", "note": "[1, 2]", "coordinates" : [ 5e1 , 4 ] }',
    *(
        make_point_json(50 + lat_step / 25, 4 + lon_step / 20)
        for lat_step in range(3)
        for lon_step in range(3)
    ),
    make_point_json(-33.5, 179.99),
    make_point_json(-33.5, -179.98),
    make_point_json(90, 0),
]
PLACES = [
    ("North", "Aby"),
    ("North", "Bree"),
    ("north", "Aby"),
    ("South", "Aby"),
    ("South ", "Çorm"),
    ("Øst", 'D"\\'),
]


class _RandomDataGenerator(random.Random):
    def skewed(self, max_id: int) -> int:
        """Return the hot key 1 a third of the time, otherwise a random ID that may exceed `max_id` by up to 5%."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_id + max_id // 20)

    def rarely(self, edge_cases: list, default: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def moment(
        self, start: datetime = datetime(2022, 9, 28), days: int = 96
    ) -> datetime:
        offset_micros = self.choice(
            [0, 0, 1, 30 * 60 * 10**6, 60 * 60 * 10**6 + 1, 86_400 * 10**6 - 1]
        )
        return start + timedelta(days=self.randrange(days), microseconds=offset_micros)

    def lifecycle(self) -> dict:
        deleted_at = self.rarely([self.moment()], None)
        return {
            "created_at_date": self.moment(),
            "last_updated_at_date": self.moment(),
            "deleted_at_date": deleted_at,
        }

    def place(self) -> str:
        return self.rarely(INVALID_POINTS, self.choice(POINTS))

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
        )
        return self.sample(rows, len(rows))

    def line_id(self) -> str:
        return self.rarely(["l1", "L1 ", "", "é\n"], f"L{self.skewed(400)}")

    def user(self, user_id: int) -> dict:
        return user(
            user_id,
            email=self.rarely(
                [f" USER{self.randint(1, USERS)}@mail.example", "none"],
                f"user{user_id}@mail.example",
            ),
            phone=self.rarely(["", "12-34"], f"+00 000 {self.skewed(4 * USERS):05d}"),
            birthdate=self.rarely(
                [date(2030, 1, 1), date(2000, 2, 29), date(1, 1, 1)], date(1990, 11, 15)
            ),
            minibio=self.choice([None, "", "Hello"]),
            **{flag: self.random() < 0.7 for flag in rides.CONFIRMATIONS},
            **{
                rides.level_column(name): self.rarely([0, 1, 3, 4], 2)
                for name in rides.PREFERENCE_LEVELS
            },
            **self.lifecycle(),
        )

    def trip(self, trip_id: int) -> dict:
        endpoint_fields = {}
        for endpoint in "departure", "arrival":
            (
                endpoint_fields[f"{endpoint}_country"],
                endpoint_fields[f"{endpoint}_display_name"],
            ) = self.choice(PLACES[:2] + PLACES)
            endpoint_fields[f"{endpoint}_gps_coordinate"] = self.place()
        return trip(
            trip_id,
            self.skewed(USERS),
            departure_date=date(2022, 12, 31) - timedelta(days=self.skewed(90)),
            departure_time=self.rarely(
                ["24:00:00", "8:30", "", "23:59:59", "08:00:00\n"], "08:00:00"
            ),
            number_of_seats=self.rarely([0, -1, 60], 3),
            price_per_seat=self.rarely([0, -5, 10**12], self.randint(8, 11)),
            return_trip=self.random() < 0.5,
            **endpoint_fields,
            **self.lifecycle(),
        )

    def booking(self, booking_id: int, steps: list[dict]) -> dict:
        step_id = self.skewed(STEPS // 8)
        seats = self.rarely([0, -1, 4], self.randint(1, 2))
        trip_id = self.rarely([self.skewed(TRIPS)], steps[step_id - 1]["fk_trip_id"])
        passenger_id = self.rarely([USERS + 1], self.skewed(USERS // 8))
        return booking(
            booking_id,
            trip_id,
            self.rarely([0], step_id),
            passenger_id,
            seats,
            self.rarely([7], 10 * seats),
        )

    def feed(self, rows: list[dict]) -> list[dict]:
        timestamps = sorted(self.moment(datetime(2023, 1, 1), 12) for _ in rows)
        null_overrides = (
            self.rarely([{self.choice(list(row)): None}], {}) for row in rows
        )
        return [
            {"feed_id": feed_id, "received_at": received_at, **row, **null_override}
            for feed_id, (row, received_at, null_override) in enumerate(
                zip(rows, timestamps, null_overrides)
            )
        ]

    def member(self) -> str:
        fields = self.fields()
        return f"{json.dumps(self.line_id())}: {json.dumps(self.rarely([None, '{}', [], 5, {}], fields))}"

    def repair(self, repair_id: int) -> dict:
        corrected_json = self.rarely(INVALID_BODIES, json.dumps(self.fields()))
        return repair(repair_id, self.skewed(400), self.line_id(), corrected_json)

    def fields(self) -> dict:
        return make_line_entry(
            self.choice(
                [
                    "Ring",
                    "ring",
                    None,
                    12,
                    '{"quoted": 1}',
                    {"nested": [1, None]},
                    "two\nlines ☃",
                ]
            ),
            TransportType=self.choice(["BUS", "TRAM", "bus", "BUS ", None, 3, True]),
            DataOwnerCode=self.rarely([None, "", "OTHER"], "OWN"),
            LinePlanningNumber=self.rarely([None, 7], "1"),
            LineDirection=self.rarely([None, "2", -1, 1.0, "x", " 1", 2**63], 1),
            **self.rarely([{"linename": "lower"}, {"Extra": [{}]}], {}),
        )

    def response(self, response_id: int) -> dict:
        day = self.choice([20, 21, 23, 24, 25])
        return response(
            response_id,
            self.rarely(
                INVALID_BODIES,
                "{" + ", ".join(self.member() for _ in range(self.randint(0, 7))) + "}",
            ),
            day,
            url=f"http://transit.example/line/?page={self.skewed(60)}",
            http_status=503 if day == 23 else self.rarely([None, 404], 200),
            fetched_at=self.moment(datetime(2022, 12, day), 3),
        )

    def line(self, row_id: int, **overrides: object) -> dict:
        defaults = {
            "uuid_line": f"row-{row_id}",
            "line_name": self.choice([None, "Ring", "ring"]),
            "transport_type": self.choice([None, "BUS", "TRAM"]),
            "line_public_number": self.choice([None, None, "7", "07", "N7", "1"]),
            "data_owner_code": self.rarely(["OTHER"], "OWN"),
            "line_planning_number": self.rarely(["2", "3", "4"], "1"),
            "line_direction": self.rarely([2], 1),
            "load_timestamp": self.rarely(
                [None], self.moment(datetime(2022, 12, 10), 7)
            ),
        }
        return line(self.line_id(), **defaults | overrides)


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    steps = [
        step(
            step_id,
            rng.skewed(TRIPS // 3),
            rng.place(),
            rng.place(),
            rng.rarely([0], 10),
        )
        for step_id in range(1, STEPS + 1)
    ]
    invalid_overrides = [
        {"data_owner_code": None},
        {"line_direction": None},
        {"transport_type": "bus"},
    ]
    staging_rows = [
        rng.line(
            row_id,
            ds=date(2022, 12, rng.randint(17, 19)),
            **rng.rarely(invalid_overrides, {}),
        )
        for row_id in range(1000, 1900)
    ]
    feed_booking_ids = (
        BOOKINGS + FEED_ROWS - 100 - rng.skewed(FEED_ROWS) for _ in range(FEED_ROWS)
    )
    return {
        "line_responses": rng.with_repeats(
            [rng.response(response_id) for response_id in range(400)]
        ),
        "line_staging": rng.with_repeats(staging_rows),
        "transit_lines": rng.with_repeats([rng.line(row_id) for row_id in range(700)]),
        "ride_users": [rng.user(user_id) for user_id in range(1, USERS + 1)],
        "trips": [
            trip(1, number_of_seats=2000),
            *(rng.trip(trip_id) for trip_id in range(2, TRIPS + 1)),
        ],
        "trip_steps": steps,
        "bookings": rng.with_repeats(
            [rng.booking(booking_id, steps) for booking_id in range(1, BOOKINGS + 1)]
        ),
        "user_feed": rng.feed([rng.user(rng.skewed(USERS)) for _ in range(FEED_ROWS)]),
        "trip_feed": rng.feed([rng.trip(rng.skewed(TRIPS)) for _ in range(FEED_ROWS)]),
        "booking_feed": rng.feed(
            [rng.booking(booking_id, steps) for booking_id in feed_booking_ids]
        ),
        "line_repairs": [rng.repair(repair_id) for repair_id in range(FEED_ROWS)],
    }
