"""Generate a synthetic warehouse with a high rate of edge cases.

Keys come from small ranges to force duplicates and ties, and are skewed so that about a third of
foreign keys are 1. Dates fall on month and business rule boundaries. Null, unknown and malformed
values are injected into every column that can contain them.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from clubmart.sources.schemas import MEASURE_COLUMNS
from tests.support import to_date_key, month_end, write_warehouse

CLUBS = 12
MEMBERS = 120
EVENTS = 500
AGREEMENTS = 400

_BOUNDARY_DATES = [
    date(2018, 12, 31),
    date(2019, 1, 1),
    date(2022, 12, 31),
    date(2023, 7, 1),
    date(2023, 10, 31),
    date(2023, 11, 16),
    date(2023, 11, 17),
    date(2023, 11, 30),
    date(2023, 12, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 16),
    date(2024, 1, 31),
    date(2024, 2, 15),
    date(2024, 2, 16),
]
_INVALID_DATE_KEYS = [0, -1, 20230229, 20231301, 9990101, 202301011, 99999999]
_EXTREME_DATE_KEYS = [10000101, 15821010, 20170101, 20991231, 99991231]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2023-02-30 10:00:00",
    "2023-11-30 24:00:00",
    "2023-11-30 23:59:60",
    " 2023-11-30 10:00:00",
    "2023-11-30 10:00:00\n",
    "2023-11-30T10:00:00",
    "2023-11-30 10:00:00.5",
    "2023-1-5 1:2:3",
    "0000-01-01 00:00:00",
    "1000-01-01 00:00:00",
    "2017-12-31 23:59:59",
    "9999-12-31 23:59:59",
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *alternatives, share=0.1):
        return self.choice(alternatives) if self.random() < share else default

    def key(self, max_key):
        return self.mostly(
            self.mostly(self.randint(1, max_key), 1, share=0.36), None, max_key + 9
        )

    def day(self):
        random_date = date(2021, 6, 1) + timedelta(days=self.randrange(1020))
        return self.mostly(self.choice(_BOUNDARY_DATES), random_date, share=0.4)

    def moment(self, base_date=None):
        day = (base_date or self.day()) + timedelta(
            days=self.choice([-1, 0, 0, 10, 11])
        )
        return datetime.combine(day, self.choice([time(0), time(12), time(23, 59, 59)]))


def _make_club(draw, key):
    club = {
        "location_key": key,
        "location_id": draw.mostly(f"C{key // 2}", None, "c0", "C" * 264, share=0.25),
        "country": draw.mostly("USA", "CAN", "CYM", "usa ", " USA", None, share=0.45),
        "is_domestic": draw.mostly(1, 0, None, share=0.2),
        "brand": draw.mostly("Main", "MAIN", None),
        "is_test_club": draw.mostly(0, 1, None),
        "close_date": draw.mostly(None, *_BOUNDARY_DATES, share=0.3),
    }
    return club if key > 2 else {"location_key": key, "location_id": "C0"}


def _make_member(draw, key):
    member = {
        "customer_key": key,
        "is_test_member": draw.mostly(None, 0, 1, 2, share=0.3),
        "current_type_key": draw.mostly(draw.choice([1, 2, 5]), None, 77),
    }
    return member if key > 1 else {}


def _make_event(draw, key):
    day = draw.day()
    event = {
        "event_key": key,
        "event_id": draw.key(EVENTS),
        "event_type_key": draw.mostly(8, 1, 2, 3, None, share=0.35),
        "start_time_key": draw.mostly(
            to_date_key(day), None, *_INVALID_DATE_KEYS, *_EXTREME_DATE_KEYS
        ),
        "location_key": draw.key(CLUBS),
        "deleted_at": draw.mostly(None, draw.moment(month_end(day)), share=0.25),
        "notes": draw.choice([None, "", "NULL", ' "a",\\\r\n']),
        "loaded_at": draw.moment(month_end(day)),
    }
    return event if key > 1 else {"start_time_key": 20231130}


def _make_activity(draw):
    return {
        "event_key": draw.key(EVENTS),
        "customer_key": draw.key(MEMBERS),
        "current_status_key": draw.mostly(7, 1, 3, None, share=0.55),
        "loaded_at": draw.moment(),
    }


def _make_agreement(draw, key):
    type_key = draw.mostly(1, 2, 3, 4, 9, None, share=0.2)
    edge_case_date_keys = [
        None,
        *_EXTREME_DATE_KEYS,
        *(_INVALID_DATE_KEYS if type_key != 1 else []),
    ]
    agreement = {
        "agreement_key": key,
        "agreement_id": draw.key(AGREEMENTS // 2),
        "agreement_type_key": type_key,
        "current_status_key": draw.mostly(1, 2, 3, 9, None),
        "sale_date_key": draw.mostly(
            to_date_key(draw.day()), None, *_INVALID_DATE_KEYS, *_EXTREME_DATE_KEYS
        ),
        "start_date_key": draw.mostly(to_date_key(draw.day()), *edge_case_date_keys),
        "end_date_key": draw.mostly(to_date_key(draw.day()), *edge_case_date_keys),
        "renew_type": draw.mostly(draw.randint(0, 2), 3, None),
        "renewal_cycle": draw.mostly(30, 0, -40, None, 2**31 - 1, share=0.3),
        "billing_cycle": draw.mostly(14, 1, None, -(2**31), share=0.3),
        "loaded_at": draw.moment(),
    }
    return agreement if key > 1 else {"sale_date_key": 20231130}


def _make_relationship(draw):
    value = Decimal(draw.randint(1, 99999)) / 100
    return {
        "agreement_key": draw.key(AGREEMENTS),
        "customer_key": draw.key(MEMBERS),
        "location_key": draw.key(CLUBS),
        "relationship_value": draw.mostly(value, 0, -value, None),
        "loaded_at": draw.moment(),
    }


def _make_invoice(draw):
    return {
        "agreement_id": draw.key(AGREEMENTS // 2),
        "invoice_type": draw.mostly(
            "Billing", "Cancellation", "cancellation ", None, share=0.3
        ),
        "invoice_status": draw.mostly(draw.choice([1, 2]), 0, None),
        "response_time": draw.mostly(str(draw.moment()), *_EDGE_CASE_TIMESTAMPS),
        "loaded_at": draw.moment(),
    }


def _make_mart_row(draw, key):
    month = date(draw.randint(2021, 2023), draw.randint(1, 12), 1)
    month = draw.mostly(month, date(2024, 1, 1))
    return {
        "mart_key": key * 3,
        "location_key": draw.mostly(
            draw.mostly(draw.randint(1, CLUBS), 1, share=0.36), None
        ),
        "club_number": draw.mostly("C0", None, "é" * 263, "é" * 264),
        "first_day": draw.mostly(month, None),
        "last_day": draw.mostly(month_end(month), month, None),
        **{name: draw.mostly(draw.randint(0, 4), None, 60) for name in MEASURE_COLUMNS},
        "created_date": draw.mostly(draw.moment(month_end(month)), draw.moment(), None),
        "created_by": draw.mostly(6, 7, 99, None, share=0.2),
    }


def write_messy_warehouse(data_dir, seed):
    """Write a synthetic warehouse generated deterministically from ``seed``."""
    draw = _RandomDataGenerator(seed)

    def make_keyed_rows(make_row, count):
        return [make_row(draw, key) for key in range(1, count + 1)]

    def make_rows_with_duplicates(make_row, count):
        rows = [make_row(draw) for _ in range(count)]
        reloaded_rows = [
            row | {"loaded_at": draw.moment()}
            for row in draw.choices(rows, k=count // 10)
        ]
        return rows + reloaded_rows + draw.choices(rows, k=count // 10)

    return write_warehouse(
        data_dir,
        clubs=make_keyed_rows(_make_club, CLUBS),
        club_members=make_keyed_rows(_make_member, MEMBERS),
        club_events=make_keyed_rows(_make_event, EVENTS),
        activities=make_rows_with_duplicates(_make_activity, 3000),
        agreements=make_keyed_rows(_make_agreement, AGREEMENTS),
        relationships=make_rows_with_duplicates(_make_relationship, 1200),
        invoice_details=make_rows_with_duplicates(_make_invoice, 1200),
        stored_mart=make_keyed_rows(_make_mart_row, 500),
    )
