"""Generate a small synthetic warehouse with data quality issues and edge cases.

Values are sampled from small pools, so duplicate IDs, ranking ties and boundary values are common.
The malformed JSON and unusual personal data are synthetic.
"""

import json
from collections.abc import Collection
from datetime import timedelta
from random import Random

from clickledger.sources.schemas import PERSONAL_COLUMNS, REQUIRED_LEDGER_COLUMNS
from clickledger.vocabulary import CONVERSION_TYPES, GOOGLE, MICROSOFT
from tests.support import CATALOG, MICROSECOND, NOW, ago

USERS = [f"u{n}" for n in range(30)] + ["", "U1", "u1 ", "￿", "😀"] + ["house"] * 12
IDS = [f"e{n}" for n in range(160)] + ["", "E1", "e1 ", "￿", "😀", 'a"b\\c\n']
TIMES = [
    *(
        ago(days, second)
        for days in (130, 90, 50, 31, 30, 16, 7, 3, 2, 1, -2)
        for second in (0, 7)
    ),
    *(ago(days, 0) - MICROSECOND for days in (90, 30, 7, 1, 0)),
]
LOG_TIMES = [
    ago(days, 0) + offset
    for days in (100, 32, 31, 30, 12, 11, 3, 2, 1, 0, -1)
    for offset in (
        timedelta(0),
        timedelta(minutes=30),
        timedelta(minutes=60) + MICROSECOND,
    )
]
CLICKS = [
    "",
    " ",
    "undefined",
    "x" * 19,
    None,
    None,
    *(f"{n}:".ljust(20, "é") for n in range(50)),
]
EMAILS = [
    *(f"user{n}@example.org" for n in range(20)),
    *(" A.b+x@DotMail.example　", "ab@dotmail.example", "a.b@c@dotmail.example"),
    *(
        "",
        " ",
        "nobody",
        "user@",
        "@example.org",
        "İ@example.org",
        "a b@example.org\x1c",
    ),
]
TEXTS = ["", "\t", "JOSÉ", " Mary Ann\xa0", "ΟΔΟΣ", "straße", 'O"Neil\\', "名前", None]
TYPES = [*CONVERSION_TYPES * 3, *["refund"] * 6, "upgrade", "subscription", "Refund"]
PLATFORMS = [GOOGLE] * 6 + [MICROSOFT] * 5 + ["other:ads"]
ACTIONS = [row["action_name"] for row in CATALOG] + [
    "Former name",
    "trial start dwh",
    "UET Goal",
]
AMOUNTS = [9.5, 9.5, 20.0, 0.1, 1e15, 0.0, -3.0]
MALFORMED_BODIES = [
    *(None, "", " \n", "<html>é😀" * 40, "null", "7"),
    *('{"error": {', "{} x", "{},{}", "[{}]", "{'a': 1}"),
]
DELIVERY = {
    "event_id": IDS,
    "event_type": TYPES,
    "platform": PLATFORMS,
    "user_id": USERS,
    "click_id": CLICKS,
    "conversion_time": TIMES,
    "conversion_value": AMOUNTS,
    "conversion_action": ACTIONS,
    "original_event_id": IDS[:40],
}


def _table(
    rng: Random, num_rows: int, pools: dict, required_columns: Collection[str] = ()
) -> list[dict]:
    """Generate random rows with some nulls, then append exact duplicates of a few of them."""

    def sample_value(name: str) -> object:
        return (
            rng.choice(pools[name])
            if name in required_columns or rng.random() > 0.06
            else None
        )

    rows = [{name: sample_value(name) for name in pools} for _ in range(num_rows)]
    return rows + rng.choices(rows[: num_rows // 10], k=num_rows // 4)


def _generate_trials(rng: Random) -> list[dict]:
    pools = {
        "event_id": IDS,
        "user_id": USERS,
        "trial_started_at": TIMES,
        "loaded_at": LOG_TIMES,
    }
    return _table(rng, 120, pools, ["loaded_at"])


def _generate_payments(
    rng: Random, types: list[str], sources: list[str], amounts: list
) -> list[dict]:
    pools = {
        "payment_id": IDS,
        "user_id": [*USERS, "stranger"],
        "payment_at": TIMES,
        "amount": amounts,
        "payment_type": types,
        "payment_source": sources,
        "payment_status": ["completed"] * 8 + ["Completed", "pending"],
        "billing_frequency": ["annual", "monthly", "Annual"],
        "plan_code": ["10", "10", "010", "10 ", "pro"],
        "loaded_at": LOG_TIMES,
    }
    return _table(rng, 200, pools, ["loaded_at"])


def _generate_profiles(rng: Random) -> list[dict]:
    click_pools = {
        "user_id": USERS,
        "conversion_gclid": CLICKS[:16],
        "conversion_msclkid": CLICKS[:12],
    }
    return _table(
        rng,
        60,
        click_pools | dict.fromkeys(PERSONAL_COLUMNS, TEXTS) | {"email": EMAILS},
    )


def _generate_attribution(rng: Random) -> list[dict]:
    pools = {
        "user_id": USERS,
        "first_touch_gclid": CLICKS,
        "first_touch_msclkid": CLICKS[:9],
    }
    return _table(rng, 40, pools)


def _generate_attempts(rng: Random, num_rows: int, event_ids: list[str]) -> list[dict]:
    pools = DELIVERY | {
        "event_id": event_ids,
        "status": ["failed"] * 7 + ["sent"] * 3 + ["retracted", "Sent", "queued"],
        "error_message": ["", "no 12 and 345", "no 6 and 7\nmore", "No ٣", "\nlate"],
        "sent_at": LOG_TIMES,
        "created_at": [NOW],
    }
    return _table(rng, num_rows, pools, REQUIRED_LEDGER_COLUMNS)


def _items(rng: Random) -> list[dict]:
    required_columns = [*REQUIRED_LEDGER_COLUMNS, "requested_at"]
    items = _table(rng, 400, DELIVERY | {"requested_at": LOG_TIMES}, required_columns)
    return [row | {"batch_id": n // 4, "idx": n % 5} for n, row in enumerate(items)]


def _generate_sparse_object(rng: Random, **fields: object) -> dict:
    """Generate a JSON object in which any field may be missing or null."""
    present_fields = {
        name: value for name, value in fields.items() if rng.random() > 0.12
    }
    return {
        name: value if rng.random() > 0.08 else None
        for name, value in present_fields.items()
    }


def _generate_index(rng: Random) -> int:
    return rng.choice([0, 0, 1, 2, 3, 99, -1])


def _generate_google_error(rng: Random, message: str) -> dict:
    names = rng.choices(
        ["conversions", "conversion_adjustments", "gclid"], k=rng.randrange(4)
    )
    path = [
        _generate_sparse_object(rng, field_name=name, index=_generate_index(rng))
        for name in names
    ]
    return _generate_sparse_object(
        rng,
        message=message,
        location=_generate_sparse_object(rng, field_path_elements=path),
    )


def _generate_body(rng: Random, platform: str) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(MALFORMED_BODIES)
    messages = [f"bad {n} –\n😀" for n in range(rng.randrange(6))]
    if platform == GOOGLE:
        body = _generate_sparse_object(
            rng,
            errors=[_generate_google_error(rng, msg) for msg in messages],
            extra=[1],
        )
    else:
        details = [
            _generate_sparse_object(
                rng, index=_generate_index(rng), propertyName="p", errorMessage=msg
            )
            for msg in messages
        ]
        body = _generate_sparse_object(
            rng,
            eventsReceived=2,
            error=_generate_sparse_object(rng, message="refused", details=details),
        )
    return json.dumps(
        body, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _generate_reply(rng: Random, batch_id: int) -> dict:
    platform = rng.choice(PLATFORMS)
    return {
        "batch_id": batch_id,
        "platform": platform,
        "kind": rng.choice(["conversion", "retraction", "other"]),
        "http_status": rng.choice([200] * 8 + [None, 202, 400, 400, 401, 401, 503]),
        "body": _generate_body(rng, platform),
        "timed_out": rng.random() < 0.08,
        "exception_text": rng.choice(
            [None] * 20 + ["", "broke", "😀" * 2000, "😀" * 2001]
        ),
        "received_at": rng.choice(LOG_TIMES),
    }


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every declared table, keyed by table name."""
    rng = Random(seed)
    subscription_types = ["initial_subscription", "renewal"]
    refund_types = ["refund", "order_refund", "chargeback"]
    return {
        "trials": _generate_trials(rng),
        "payments": [
            *_generate_payments(rng, ["order"], ["order"] * 5 + ["manual"], AMOUNTS),
            *_generate_payments(
                rng, subscription_types, ["subscription"] * 5 + ["order"], AMOUNTS
            ),
            *_generate_payments(
                rng, refund_types, ["order", "manual"], [-9.5, -9.5, -1.0, 2.0]
            ),
        ],
        "user_profiles": _generate_profiles(rng),
        "attribution": _generate_attribution(rng),
        "ledger": _generate_attempts(rng, 600, IDS)
        + _generate_attempts(rng, 200, IDS[:4]),
        "action_catalog": [
            *CATALOG[:-1],
            {"resource_name": "actions/0", "action_name": CATALOG[0]["action_name"]},
            {
                "resource_name": "actions/1",
                "action_name": CATALOG[-1]["action_name"] + " ",
            },
        ],
        "upload_items": _items(rng),
        "upload_responses": [
            _generate_reply(rng, batch_id) for batch_id in range(15, 260)
        ],
    }
