"""Constants shared by all tables in the library: platforms, event types and request kinds."""

GOOGLE = "google_ads"
MICROSOFT = "microsoft_ads"
PLATFORMS = (GOOGLE, MICROSOFT)

# Click ID field name for each platform.
CLICK_ID_NAMES = {GOOGLE: "gclid", MICROSOFT: "msclkid"}

# Maximum number of items per request for each platform.
BATCH_LIMITS = {GOOGLE: 2000, MICROSOFT: 1000}

CONVERSION = "conversion"
RETRACTION = "retraction"
KINDS = (CONVERSION, RETRACTION)

# Event types reported as conversions. Types in the same family share a failure count.
FAMILY_OF_TYPE = {
    "trial_start": "trial",
    "monthly_subscription": "subscription",
    "yearly_subscription": "subscription",
    "document_purchase": "document",
    "chat_purchase": "chat",
}
CONVERSION_TYPES = tuple(FAMILY_OF_TYPE)
FAMILIES = tuple(dict.fromkeys(FAMILY_OF_TYPE.values()))

# Used as both the event type and the family of a retraction.
REFUND = "refund"
