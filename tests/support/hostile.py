"""Small random tables in which nearly every row is an edge case.

The rows are made up for the tests, and much of their text is corrupted on purpose. Values come from
short lists, so that keys repeat, ties are common and gaps fall exactly on the tolerances.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from daybook.schemas import DAILY_FEEDS
from tests.support import tables as t

TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "None",
        "0012",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        '\\"',
    ),
    *("tab\there", "two\nlines", "crlf\r\nend", "cr\rend", "#hash", "Ünï ß 山 🎿", "￮"),
    "long " * 600,
]

_NAMES = [
    *["Venmo"] * 8,
    *(
        "venmo",
        "Venmo ",
        "AMAZON.COM",
        "amazonia",
        " Amazon",
        "Amazon Tips 1",
        "GEICO",
        "geico",
    ),
    *(
        "Convenience Check Adjustment",
        "HOMEOWNERS INSURANCE",
        "Cafe",
        "Cafe",
        "Kiosk",
        None,
    ),
]
_AMOUNTS = [
    0,
    0.01,
    4.99,
    5,
    35,
    44.99,
    45,
    49,
    50,
    50,
    51,
    51.01,
    55,
    65,
    65.01,
    1060,
    1060.01,
]
_CATEGORIES = [None, "", "Income", "restaurants", "restaurants", *t.CATEGORIES]
_TYPES = [
    *(
        "AlpineSki",
        "ALPINESki",
        "alpine-ski",
        "BackcountrySki",
        "SNOWBOARD",
        "SnowBoard",
    ),
    *("Alpine Ski", " AlpineSki", "NordicSki", "Run", "Workout", None),
]
_MEASURES = [None, t.NAN, 0.0, 7.25, 7.35, 60.0, 61.5, 435.0, -0.04]
# Days on which a default window or mark begins or ends.
_BOUNDARY_DATES = [
    "2022-03-16",
    "2022-11-01",
    "04-19",
    "04-19",
    "05-08",
    "07-05",
    "07-12",
    "07-12",
    "07-31",
]

_BAD_DATES = [
    None,
    "",
    "2023-02-30",
    "2023-7-1",
    " 2023-07-01",
    "2023-07-01\n",
    "2023",
    "07/01/23",
]
_BAD_TIMESTAMPS = [
    *_BAD_DATES,
    "2023-07-01",
    "2023-07-01T24:00:00",
    "2023-07-01 10:00:00",
]
_BAD_MONEY = [
    None,
    "",
    "1.234",
    "1e2",
    "+1",
    ".5",
    "1.",
    "1,5",
    " 1",
    "NaN",
    "1" * 17,
    "١",
]
_NUMBERS = [None, 0, "0", "-0", 60, "60", 60.0, "60.00", 61.5, 435, 1e-7, 12345678.5]
_BAD_NUMBERS = ["", "n/a", "1e2", " 1", "NaN", "Infinity", True, [1], {"value": 1}]


class _RandomDataGenerator(Random):
    def mostly(self, usual, rare):
        return self.choice(rare) if self.random() < 0.07 else usual

    def owner(self):
        return self.choice([1, 1, 1, 2, 3, self.randrange(4, 40)])

    def day(self):
        return t.day(self.choice(_BOUNDARY_DATES)) + timedelta(
            self.choice([-21, -20, -15, -2, -1, 0, 0, 1])
        )

    def day_text(self):
        return self.mostly(self.day().isoformat(), _BAD_DATES)

    def time_text(self):
        ending = self.choice(["", "Z", ".5", ".123456Z", "-07:00", "+05:30", "-00:30"])
        return self.mostly(f"{self.day()}T23:30:00{ending}", _BAD_TIMESTAMPS)

    def money_text(self):
        return self.mostly(str(self.choice(_AMOUNTS)), [*_BAD_MONEY, "9" * 11 + ".99"])

    def number(self):
        return self.mostly(self.choice(_NUMBERS), _BAD_NUMBERS)

    def account(self):
        return self.choice(
            ["aspiration", "aspiration", "aspiration", "card one", "0012"]
        )

    def bank_id(self):
        return self.mostly(str(self.randrange(500)), ["", "Z", "é", "🎿", "￮"])

    def some(self, make, most):
        """A list that may be missing or empty and may hold nulls."""
        items = [self.mostly(make(), [None]) for _ in range(self.randrange(most))]
        return self.mostly(items, [None])

    def fields(self, **fields):
        return {name: value for name, value in fields.items() if self.random() > 0.03}

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 8)

    def landing(self):
        return {"owner_id": self.owner(), "batch": self.randrange(5)}


def _generate_stored_tables(dice: _RandomDataGenerator) -> dict[str, list[dict]]:
    pick = dice.choice

    def transaction(number):
        amount = dice.mostly(pick(_AMOUNTS) * pick([1, 1, -1]), [None])
        place = {
            "owner_id": dice.owner(),
            "account": dice.account(),
            "merchant_name": pick(TEXTS),
        }
        name = dice.mostly(pick(_NAMES), TEXTS)
        return t.bank(
            dice.bank_id(), dice.day(), amount, name, pick(_CATEGORIES), **place
        )

    def expense(number):
        row = t.make_expense(
            number, dice.day(), pick([0, pick(_AMOUNTS)]), pick([0, pick(_AMOUNTS)])
        )
        return row | {
            "owner_id": dice.owner(),
            "is_payment": dice.random() < 0.4,
            "category": pick(_CATEGORIES),
            "description": pick(TEXTS + _NAMES),
            "user_names": dice.choices(TEXTS, k=dice.randrange(3)),
            "group_id": pick([None, 1, 2**60 + 1]),
            "group_name": pick(TEXTS),
            **dice.mostly(
                {}, [{"net_balance": None}, {"paid_share": None}, {"owed_share": None}]
            ),
        }

    def activity(number):
        other = {
            "owner_id": dice.owner(),
            "name": pick(TEXTS),
            "max_speed": pick(_MEASURES),
        }
        return t.make_activity(
            dice.randrange(150), dice.day(), pick(_TYPES), pick(_MEASURES), **other
        )

    def worn(number, *measures, **other):
        values = {name: pick(_MEASURES) for name in measures}
        return t.make_wearable_row(
            number - 99, dice.day(), owner_id=dice.owner(), **values, **other
        )

    bedtime = datetime(2023, 3, 12, 2, 30)
    makers = {
        "bank_transactions": (transaction, 700),
        "shared_expenses": (expense, 400),
        "activities": (activity, 150),
        "heart_days": (lambda n: worn(n, "cardio", "resting_heart_rate"), 150),
        "sleep_sessions": (
            lambda n: worn(n, "minutes_asleep", start_time=bedtime),
            150,
        ),
        "daily_readings": (
            lambda n: worn(n, "value", feed=pick([*DAILY_FEEDS, "steps"])),
            300,
        ),
    }
    return {
        name: dice.with_copies(list(map(make, range(n))))
        for name, (make, n) in makers.items()
    }


def _generate_response(dice: _RandomDataGenerator, number: int) -> dict:
    def reading():
        return dice.fields(
            dateTime=dice.day_text(), value=dice.number(), extra={"a": [1]}
        )

    def zone():
        name = dice.choice(["Fat Burn", "Cardio", "Peak", "peak", "Resting"])
        return dice.fields(name=name, minutes=dice.number())

    def heart():
        value = dice.fields(
            restingHeartRate=dice.number(), heartRateZones=dice.some(zone, 5)
        )
        return dice.fields(
            dateTime=dice.day_text(), value=dice.mostly(value, [None, "none"])
        )

    def sleep():
        times = {"startTime": dice.time_text(), "endTime": dice.time_text()}
        return dice.fields(
            dateOfSleep=dice.day_text(), minutesAsleep=dice.number(), **times
        )

    def activity():
        return dice.fields(
            id=dice.mostly(dice.randrange(200), [None, "17", 1.5, 12.0, "x", 2**63]),
            moving_time=dice.mostly(60, [None, "60", 60.5]),
            elapsed_time=90,
            start_date=dice.time_text(),
            start_date_local=dice.time_text(),
            name=dice.choice(TEXTS),
            type=dice.choice(_TYPES),
            max_speed=dice.number(),
        )

    makers = {"activities": activity, "activities/heart": heart, "sleep": sleep}
    feed = dice.choice([*makers, *makers, *DAILY_FEEDS, "steps"])
    key = feed.replace("/", "-")
    make = makers.get(feed, reading)
    body = json.dumps({key: dice.some(lambda: dice.mostly(make(), [3, "text", []]), 9)})
    broken = [
        None,
        "",
        "timed out",
        body[:-2],
        f"{body} x",
        f"[{body}]",
        body.replace('"', "'"),
    ]
    content = (
        body if dice.random() < 0.85 else dice.choice([*broken, f'{{"{key}": {{}}}}'])
    )
    return t.make_fitness_response(number, feed, content, **dice.landing())


def _generate_landing_tables(dice: _RandomDataGenerator) -> dict[str, list[dict]]:
    pick = dice.choice
    labels = ["A", "B", "C", "a", None]

    def entry():
        taxonomy = dice.mostly((pick(labels), pick(labels)), [None])
        path = dice.some(lambda: pick(labels), 5)
        id = dice.mostly(dice.bank_id()[:2], [None])
        return t.entry(
            id, dice.day_text(), dice.money_text(), pick(_NAMES + TEXTS), taxonomy, path
        )

    def page(number):
        request = {
            "page_offset": pick([0, 5]),
            "total_transactions": pick([None, 0, 3, 8]),
        }
        return t.make_bank_page(
            number,
            dice.some(entry, 9),
            account=dice.account(),
            **request,
            **dice.landing(),
        )

    def user():
        shares = (dice.money_text() for _ in range(3))
        return t.make_user(
            pick([7, 7, None, dice.randrange(300)]), *shares, pick(TEXTS)
        )

    def record(number):
        return t.make_expense_record(
            number, dice.mostly(dice.randrange(370, 430), [None])
        ) | {
            "viewer": {"id": dice.mostly(7, [None])},
            "date": dice.time_text(),
            "description": pick(TEXTS),
            "payment": pick([None, True, False]),
            "deleted_at": pick([None] * 6 + ["", "2023-07-02T00:00:00Z"]),
            "group_id": pick([None, 1, 2, 3]),
            "category": dice.mostly({"name": pick(labels)}, [None]),
            **pick([{}, {"cost": dice.money_text(), "users": dice.some(user, 4)}]),
            **dice.landing(),
        }

    return {
        "bank_pages": [page(n) for n in range(200)],
        "expense_records": [record(n) for n in range(400)],
        "expense_groups": [
            t.make_group_listing(n, pick([1, 2]), pick(TEXTS), **dice.landing())
            for n in range(40)
        ],
        "fitness_responses": [_generate_response(dice, n) for n in range(400)],
    }


def _generate_config_tables(dice: _RandomDataGenerator) -> dict[str, list[dict]]:
    values = {
        "transaction_id": ["1", "12", "Z"],
        "name": ["Cafe", "Kiosk", "", " padded "],
    }
    fields = [
        *values,
        *values,
        "primary",
        "detailed",
        "path0",
        "path1",
        "path2",
        "path3",
        "label",
    ]
    rules = [
        t.make_rule(
            number,
            field,
            dice.choice(values.get(field, "AB")),
            dice.choice(t.CATEGORIES),
        )
        for number, field in enumerate(fields * 3)
    ]
    starts = [
        "2022-11-01",
        " 12 WEEKS AGO ",
        "1 week ago",
        "0100 weeks ago",
        "2023-04-03",
    ]
    ends = ["today", "Today ", "0 weeks ago", "2023-07-31", "2023-07-05", "2023-04-19"]
    unreadable = [
        *_BAD_DATES,
        "12345 weeks ago",
        "2  weeks ago",
        "\ttoday",
        "1 weeK ago",
    ]
    sources = ["wearable", "bank", "bank", "shared", "activities"]
    windows = [
        {
            "window_id": owner * 10 + number,
            "owner_id": owner,
            "step": "extract" if target in sources else "transform",
            "target": target,
            "start_text": dice.choice(starts if owner < 6 else starts + unreadable),
            "end_text": dice.mostly(dice.choice(ends), unreadable),
        }
        for owner in range(14)
        for number, target in enumerate(
            [*sources, "skis", "vitals", "ledger", "ledger"]
        )
    ]
    return {
        "category_rules": [*rules, rules[0] | {"rule_id": 99, "source": "other"}],
        "run_windows": windows,
        "linked_accounts": [
            {
                "link_id": number,
                "owner_id": number % 12,
                "account": dice.choice(["card", "new"]),
            }
            for number in range(20)
        ],
    }


def generate_adversarial_tables(seed: int = 1) -> dict[str, list[dict]]:
    """The rows of every input table, by table name."""
    dice = _RandomDataGenerator(seed)
    return (
        _generate_stored_tables(dice)
        | _generate_landing_tables(dice)
        | _generate_config_tables(dice)
    )
