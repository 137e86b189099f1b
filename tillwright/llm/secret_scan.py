"""Secret detection and redaction using an Aho-Corasick prefilter, regexes anchored at its hits, and checksums."""

import base64
import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillwright.llm.batches import add_columns
from tillwright.llm.frames import to_valid_text, unique_column_name

# The Base62, Base58Check and Bech32 alphabets, and the Bech32 checksum generator (BIP 173).
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = re.sub("[0OIl]", "", _BASE62)
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
# Lowercase the automaton's input and map every hex digit to 0, so a run of hex digits can be matched as a keyword.
_NORMALISATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte
    for byte in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. Every ``pattern`` match must start with one of ``keywords``; no keyword may contain another.

    Keywords are case-insensitive and treat all hex digits as equal. A match is reported if it passes ``accepts``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match], bool] = bool


def has_crc32(match: re.Match) -> bool:
    """Return whether the ``check`` group is the Base62-encoded CRC-32 of the ``body`` group."""
    return _decode_base_n(match["check"], _BASE62) == zlib.crc32(match["body"].encode())


def has_base58_check(match: re.Match) -> bool:
    """Return whether the Base58-decoded match ends with the first four bytes of its payload's double SHA-256."""
    number = _decode_base_n(match[0], _BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_bech32_check(match: re.Match) -> bool:
    """Return whether the match ends with a valid six-character Bech32 checksum."""
    prefix, _, digits = match[0].lower().rpartition("1")
    high_bits, low_bits = zip(*(divmod(byte, 32) for byte in prefix.encode()))
    remainder = 1
    for value in (*high_bits, 0, *low_bits, *map(_BECH32.index, digits)):
        overflow, remainder = divmod(remainder * 32 + value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def has_signing_header(match: re.Match) -> bool:
    """Return whether the Base64-decoded ``header`` group declares a signing algorithm."""
    header = match["header"]
    return b'"alg"' in base64.urlsafe_b64decode(header[: len(header) // 4 * 4])


def has_luhn_digit(match: re.Match) -> bool:
    """Return whether the match ends with a valid Luhn check digit."""
    digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


# Generic patterns validated by length only.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18
    ),
    SecretRule("hex", ("0" * 16,), r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
)

_CRC_TOKEN_PATTERN = (
    r"_(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})(?![A-Za-z0-9])"
)
# Published formats. All but the last two include a checksum, which filters out false positives.
FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        "gh[pousr]" + _CRC_TOKEN_PATTERN,
        has_crc32,
    ),
    SecretRule("npm", ("npm_",), "npm" + _CRC_TOKEN_PATTERN, has_crc32),
    SecretRule(
        "card",
        ("0" * 15, "0000 0000 0000 ", "0000-0000-0000-"),
        r"\b[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{3,4}\b",
        has_luhn_digit,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{_BASE58}]{{107}}\b",
        has_base58_check,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}\b",
        has_bech32_check,
    ),
    SecretRule(
        "web_token",
        ("eyJ",),
        r"(?<![\w-])(?P<header>eyJ[\w-]++)\.[\w-]++\.[\w-]{43,}",
        has_signing_header,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----"
        r"((?:[^-]|-(?!----))*+-----END [A-Z ]+-----|(?:\s+[A-Za-z0-9+/=]{40,})+)",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, *, text: str = "text", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Scan the full text and add ``secrets``: each secret's ``kind``, ``start`` and exclusive ``end`` in code points.

    Matches of the same kind are leftmost and non-overlapping, even if a match fails validation; different kinds may
    overlap. Spans are sorted by start, then by position in ``rules``. Null or empty text gives an empty array. Every
    row, including duplicates, is scanned without a shuffle. Empty input returns an empty DataFrame.
    """

    def scan_batches(batches: Iterable[pa.Array]) -> Iterator[tuple]:
        scanner = _SecretScanner(rules)
        for texts in batches:
            yield ([scanner.spans(doc) for doc in texts.to_pylist()],)

    return add_columns(
        docs,
        to_valid_text(text),
        "secrets array<struct<kind: string, start: int, end: int>>",
        scan_batches,
    )


def redact_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret with ``placeholder``, merging overlapping spans. Other content and nulls are unchanged."""

    def redact_batches(batches: Iterable[pa.Array]) -> Iterator[tuple]:
        scanner = _SecretScanner(rules)
        for texts in batches:
            yield (
                [
                    _redact_spans(doc, scanner.spans(doc), placeholder)
                    for doc in texts.to_pylist()
                ],
            )

    redacted_col = unique_column_name(docs, "redacted")
    scanned_df = add_columns(
        docs, to_valid_text(text), f"{redacted_col} string", redact_batches
    )
    return scanned_df.withColumn(text, coalesce(redacted_col, text)).drop(redacted_col)


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_normalise_text(keyword)].add(rule_id)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_ids))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        matches = []
        last_match_end = [0] * len(self._rules)
        for end_index, (length, rule_ids) in self._automaton.iter(
            _normalise_text(text)
        ):
            start = end_index + 1 - length
            for rule_id in rule_ids:
                if start >= last_match_end[rule_id] and (
                    match := self._patterns[rule_id].match(text, start)
                ):
                    last_match_end[rule_id] = match.end()
                    if self._rules[rule_id].accepts(match):
                        matches.append((start, rule_id, match.end()))
        return [
            (self._rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(matches)
        ]


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(digits))
    )


def _normalise_text(text: str) -> str:
    """Normalise each code point to one ASCII character, so offsets match the original text."""
    return text.encode("ascii", "replace").translate(_NORMALISATION_TABLE).decode()


def _redact_spans(
    text: str, spans: list[tuple[str, int, int]], placeholder: str
) -> str | None:
    """Return the redacted text, or ``None`` if there are no spans, to avoid sending unchanged text back to the JVM."""
    segments, position = [], 0
    for _, start, end in spans:
        if start >= position:
            segments.append(text[position:start])
        position = max(position, end)
    return placeholder.join([*segments, text[position:]]) if spans else None
