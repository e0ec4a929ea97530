"""Credential patterns used by the secret scanner."""

from typing import NamedTuple


class SecretRule(NamedTuple):
    """A Java regex rule whose `value_group` must capture at least `min_length` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s+[\w+/=]{16,})*+"
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +[\w.~+/-]{16,}=*"),
    SecretRule("basic_auth", r"(?i)authorization: *basic +[A-Za-z0-9+/]{12,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{4,256}@"),
    SecretRule("aws_session_key", r"\bASIA[A-Z0-9]{16}\b"),
    SecretRule("azure_storage_key", r"AccountKey=[A-Za-z0-9+/]{86}=="),
    SecretRule("google_api_key", r"\bAIza[\w-]{35}"),
    SecretRule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("gitlab_token", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("npm_token", r"\bnpm_[A-Za-z0-9]{36}\b"),
    SecretRule("pypi_token", r"\bpypi-AgE[\w-]{50,}"),
)

RULES = BASE_RULES + FORMAT_RULES
