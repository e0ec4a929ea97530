"""Sync configuration, validated on construction."""

import json
import re
from dataclasses import asdict, dataclass, field, fields
from datetime import UTC, datetime, timedelta
from typing import Self

from clickledger.vocabulary import CONVERSION_TYPES, GOOGLE, MICROSOFT, PLATFORMS

# Email domains that ignore dots and plus suffixes in the local part of an address.
DOTLESS_DOMAINS = ("gmail.com", "googlemail.com")

# Default action (Google) and goal (Microsoft) name templates, formatted with the event type label.
ACTION_NAME_FORMATS = {GOOGLE: "{label} DWH", MICROSOFT: "UET {label}"}


@dataclass(frozen=True)
class SyncOptions:
    """Options that control which events a run delivers and how their payloads are built.

    Attributes:
        run_time: Fixed timestamp used as the current time throughout a run.
        lookback_days: Lookback window in 24-hour days. Older events are not eligible for delivery.
        max_retries: Maximum failed attempts per delivery, including the initial attempt.
        renewals: Whether subscription renewals count as conversions.
        currency_code: Currency code attached to every value. No currency conversion is applied.
        enhanced_conversions: Whether payloads include hashed email, hashed names and address.
        dry_run: Count and preview due deliveries without sending or writing anything.
        any_platform: Send an event to both platforms as long as it is open on either. This causes
            redeliveries; by default each platform is evaluated independently.
        consent_granted: Consent status declared in every payload.
        google_customer_id: ID of the Google Ads account that receives the requests.
        action_names: Overrides for the default action names, by platform and event type.
        dotless_domains: Email domains for which dots and plus suffixes are stripped from the
            local part before hashing.
    """

    run_time: datetime
    lookback_days: int = 30
    max_retries: int = 3
    renewals: bool = False
    currency_code: str = "USD"
    enhanced_conversions: bool = True
    dry_run: bool = False
    any_platform: bool = False
    consent_granted: bool = True
    google_customer_id: str = ""
    action_names: dict[str, dict[str, str]] = field(default_factory=dict)
    dotless_domains: tuple[str, ...] = DOTLESS_DOMAINS

    def __post_init__(self) -> None:
        if not isinstance(self.run_time, datetime) or self.run_time.utcoffset() is None:
            raise ValueError(
                f"run_time must be a datetime with a time zone: {self.run_time!r}"
            )
        object.__setattr__(self, "run_time", self.run_time.astimezone(UTC))
        object.__setattr__(self, "dotless_domains", tuple(self.dotless_domains))
        for flag in (option.name for option in fields(self) if option.type is bool):
            if not isinstance(getattr(self, flag), bool):
                raise ValueError(
                    f"{flag} must be True or False: {getattr(self, flag)!r}"
                )
        for name in ("lookback_days", "max_retries"):
            value = getattr(self, name)
            if type(value) is not int or value < 0:
                raise ValueError(f"{name} must be a whole number, 0 or more: {value!r}")
        if not re.fullmatch("[A-Z]{3}", self.currency_code):
            raise ValueError(
                f"currency_code must be three capitals: {self.currency_code!r}"
            )
        if not re.fullmatch("[0-9]*", self.google_customer_id):
            raise ValueError(
                f"google_customer_id must be digits: {self.google_customer_id!r}"
            )
        for platform, names in self.action_names.items():
            if platform not in PLATFORMS or not set(names) <= set(CONVERSION_TYPES):
                raise ValueError(
                    f"action_names has an unknown key: {platform}, {sorted(names)}"
                )

    def to_json(self) -> str:
        """Serialize the options to the JSON format stored with each run."""
        return json.dumps(
            asdict(self), default=datetime.isoformat, indent=2, sort_keys=True
        )

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize options written by `to_json`."""
        values = json.loads(text)
        return cls(**values | {"run_time": datetime.fromisoformat(values["run_time"])})

    @property
    def window_start(self) -> datetime:
        """The inclusive start of the lookback window. The window has no upper bound."""
        return self.run_time - timedelta(days=self.lookback_days)

    @property
    def failure_cap(self) -> int:
        """The failure count that closes a delivery. Every delivery gets at least one attempt."""
        return max(self.max_retries, 1)

    def action_name(self, platform: str, event_type: str) -> str:
        """Return the conversion action or goal name for a platform and event type."""
        label = event_type.replace("_", " ").title()
        default = ACTION_NAME_FORMATS[platform].format(label=label)
        return self.action_names.get(platform, {}).get(event_type, default)
