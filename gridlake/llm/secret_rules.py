"""Secret detection rules, based on the formats published by credential issuers."""

import base64
import json
import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(c for c in BASE62 if c not in "0OIl")


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one type of secret.

    Attributes:
        keywords: Case-insensitive prefixes. Every match of ``pattern`` starts with one of them.
        group: The capture group that contains the secret.
        is_valid: Whether to report the secret. A rejected match still consumes its text.
        reports_match: Whether a finding spans the full match. Only the secret is ever redacted.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    is_valid: Callable[[str], bool] = bool
    group: int = 0
    reports_match: bool = False


def has_crc32(token: str) -> bool:
    """Check that the 30 random characters after the prefix are followed by their base62 CRC-32."""
    return _decode_base_n(token[-6:], BASE62) == zlib.crc32(token[-36:-6].encode())


def has_base58_checksum(key: str) -> bool:
    """Check that the last four bytes match the start of the payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8)
    return sha256(sha256(decoded[:-4]).digest()).digest()[:4] == decoded[-4:]


def has_jwt_header(token: str) -> bool:
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** i
        for i, digit in enumerate(digits[::-1])
    )


# Generic credential patterns, independent of the issuer.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        lambda value: len(value) >= 8,
        group=2,
        reports_match=True,
    ),
    SecretRule(
        "access", ("AKIA",), re.compile("AKIA[A-Z0-9]+"), lambda key: len(key) >= 16
    ),
    # The prefilter normalizes every hex digit to 0, so this keyword matches any 32 hex digits.
    SecretRule(
        "hex", ("0" * 32,), re.compile("[0-9a-f]+"), lambda digits: len(digits) >= 32
    ),
)

ISSUER_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile("gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
        has_crc32,
    ),
    SecretRule(
        "npm", ("npm_",), re.compile("npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), has_crc32
    ),
    SecretRule(
        "wallet", ("xprv",), re.compile(f"xprv[{BASE58}]{{107}}"), has_base58_checksum
    ),
    SecretRule(
        "jwt",
        ("eyJ",),
        re.compile(r"eyJ[\w-]+(?:\.[\w-]+){0,2}", re.ASCII),
        lambda token: token.count(".") == 2 and has_jwt_header(token),
    ),
    SecretRule("slack", ("xox",), re.compile(r"xox[abprs]-\d[A-Za-z0-9-]{20,}")),
    SecretRule(
        "stripe", ("sk_live_", "rk_live_"), re.compile("[sr]k_live_[A-Za-z0-9]{24,}")
    ),
    SecretRule(
        "google", ("AIza",), re.compile(r"(?<![\w-])AIza[\w-]{35}(?![\w-])", re.ASCII)
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        re.compile(
            r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
            r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
            r"|(?:\s++[A-Za-z0-9+/=]{40,})++)"
        ),
    ),
)

# Secrets with no fixed format, detected from the surrounding context.
CONTEXT_RULES = (
    SecretRule(
        "named_key",
        ("secret_key", "access_key", "private_key", "api-key"),
        re.compile(
            r"""(?:secret_|access_|private_|api-)key["']?\x20*[:=]\x20*["']?([\w+/.=-]{16,})""",
            re.IGNORECASE | re.ASCII,
        ),
        group=1,
    ),
    SecretRule(
        "bearer",
        ("Bearer ",),
        re.compile(r"Bearer\x20([\w.~+/-]{20,}=*)", re.IGNORECASE | re.ASCII),
        lambda token: any(map(str.isdigit, token)),
        group=1,
    ),
    # Ignore variable references and passwords masked with asterisks.
    SecretRule(
        "url_password",
        ("://",),
        re.compile(r"://[\w.~%+-]{0,128}:([\w.~%!$&*+=:-]{1,256})@", re.ASCII),
        lambda password: not password.startswith(("$", "***")),
        group=1,
    ),
)

RULES = GENERIC_RULES + ISSUER_RULES + CONTEXT_RULES
