"""Replace PII with keyed, format-preserving pseudonyms.

Only valid values are replaced, and their pseudonyms are also valid: card numbers pass the Luhn
check and dates are real calendar dates. The permutation is applied to the normalised value, so a
card number, phone number or date maps to the same pseudonym in every document regardless of
formatting, and distinct values never collide. No lookup table or shuffle is needed.

The format ``+1 (ddd) ddd-dddd`` is unambiguously a phone number, so any area code is accepted.

This is not anonymisation: anyone with the key can restore the original values, and pseudonyms
reveal each value's frequency and length.
"""

import functools
import ipaddress
import itertools
import re
import string
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from namesieve.llm.batches import to_bytes_list, map_column
from namesieve.llm.documents import DOC_ID, TEXT
from namesieve.llm.feistel import Feistel

_MIN_KEY_BYTES = 16

_DIGITS = string.digits
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Dates are permuted within their era. Each era starts on January 1 of one of these years.
_ERA_STARTS = [date(year, 1, 1).toordinal() for year in (1, 1900, 2100)]
_ERAS = list(map(range, _ERA_STARTS, [*_ERA_STARTS[1:], date.max.toordinal() + 1]))
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH = "|".join(_MONTHS)

# The local part and domain may use any Unicode script and have any length.
_EMAIL = regex.compile(
    r"(?<![\w.%+-])[\w.%+-]++@(?:[\p{L}\p{M}\p{N}-]++\.)+\p{L}[\p{L}\p{M}]++"
)
_MAILBOX_CHUNK = 64
_UNICODE_ROW = 128

# Candidate patterns for numbers and dates. Each kind's pseudonymizer validates the match.
_PII_PATTERNS = {
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7} [A-Z\d]{1,4})",
    "card": r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){2,3}[ -]\d{1,4}|[ -]\d{6}[ -]\d{4,5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+1[ .-]?|1[.-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}"
        r"|\+1[ .-]?\([01]\d\d\) ?\d{3}[ .-]\d{4}"
        r"|\+1 ?[2-9]\d{9}|\+[2-9]\d(?:[ .-]?\(?\d\)?){6,13}"
    ),
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    "date": (
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}"
        rf"|(?:{_MONTH}) \d\d?, \d{{4}}|\d\d? (?:{_MONTH}) \d{{4}}"
    ),
}
_CANDIDATE_PATTERN = re.compile(
    r"(?<![a-zA-Z\d])(?<!\d\.)(?:"
    + "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PII_PATTERNS.items())
    + r")(?=T\d\d:|(?![a-zA-Z\d]|\.\d))",
    re.ASCII,
)


def pseudonymize(docs: DataFrame, key: bytes, day_first: bool = False) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text``, ``n_pii`` and replaced ``spans``.

    Each span has a ``kind`` (card, iban, ssn, phone, ip, date or email) and the pseudonym's
    zero-based character offsets ``start`` (inclusive) and ``end`` (exclusive). When matches overlap,
    email addresses take precedence, then the leftmost match, then the longest valid one.
    `day_first` controls how ambiguous slash-separated dates are parsed.

    Texts may be of any length; null and empty texts are unchanged. Duplicate rows and null ids get
    no special handling. Other columns are ignored, and empty input produces empty output.
    """
    return _rewrite_documents(docs, Feistel(key), day_first)


def depseudonymize(docs: DataFrame, key: bytes, day_first: bool = False) -> DataFrame:
    """Reverse `pseudonymize`. Zero-padding of days and months may not be preserved.

    A space-separated IBAN is misparsed if its pseudonym plus the next word is also a valid IBAN.
    """
    return _rewrite_documents(docs, Feistel(key, inverse=True), day_first)


def _rewrite_documents(docs: DataFrame, cipher: Feistel, day_first: bool) -> DataFrame:
    if len(cipher.key) < _MIN_KEY_BYTES:
        raise ValueError(f"the key must have at least {_MIN_KEY_BYTES} bytes")
    handlers = _PSEUDONYMIZERS | {
        "date": functools.partial(_pseudonymize_date, day_first=day_first)
    }
    pseudonymizers = {
        kind: functools.partial(handler, cipher=cipher)
        for kind, handler in handlers.items()
    }

    def rewrite_batch(texts: pa.Array) -> Iterable:
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        rows = zip(to_bytes_list(texts), candidate_mask)
        return zip(
            *(
                _rewrite_text(text, pseudonymizers) if is_candidate else (text, [])
                for text, is_candidate in rows
            )
        )

    schema = f"{TEXT} binary, spans array<struct<kind: string, start: int, end: int>>"
    return map_column(docs, col(TEXT).cast("binary"), rewrite_batch, schema).select(
        DOC_ID, col(TEXT).cast("string"), size("spans").alias("n_pii"), "spans"
    )


def _rewrite_text(
    content: bytes, pseudonymizers: dict[str, Callable]
) -> tuple[bytes, list[tuple]]:
    text = content.decode("utf-8", "surrogateescape")
    parts, spans = [], []
    cursor = offset_shift = 0
    for kind, start, end, pseudonym in _find_pii(text, pseudonymizers):
        spans.append(
            (kind, start + offset_shift, start + offset_shift + len(pseudonym))
        )
        parts += [text[cursor:start], pseudonym]
        offset_shift += len(pseudonym) - (end - start)
        cursor = end
    return "".join([*parts, text[cursor:]]).encode("utf-8", "surrogateescape"), spans


def _find_pii(
    text: str, pseudonymizers: dict[str, Callable]
) -> Iterator[tuple[str, int, int, str]]:
    """Yield (kind, start, end, pseudonym) for emails and for valid numeric PII outside them."""
    cursor = 0
    for email_match in _EMAIL.finditer(text) if "@" in text else ():
        yield from _find_numeric_pii(text, cursor, email_match.start(), pseudonymizers)
        yield "email", *email_match.span(), pseudonymizers["email"](email_match[0])
        cursor = email_match.end()
    yield from _find_numeric_pii(text, cursor, len(text), pseudonymizers)


def _find_numeric_pii(
    text: str, cursor: int, end: int, pseudonymizers: dict[str, Callable]
) -> Iterator[tuple]:
    while candidate := _CANDIDATE_PATTERN.search(text, cursor, end):
        start = candidate.start()
        cursor = start + 1
        # A greedy match may include the next word, so also try prefixes ending at a separator.
        for separator in reversed(list(re.finditer(r"[ -]|$", candidate[0]))):
            match = _CANDIDATE_PATTERN.fullmatch(text, start, start + separator.start())
            if match and (pseudonym := pseudonymizers[match.lastgroup](match[0])):
                yield match.lastgroup, *match.span(), pseudonym
                cursor = match.end()
                break


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_fields(value: str, replacements: Iterable, pattern: str = r"\d") -> str:
    """Replace each match of `pattern` (a digit by default) with the next of `replacements`."""
    remaining = iter(replacements)
    return re.sub(pattern, lambda _: str(next(remaining)), value)


def _luhn_check_digit(digits: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _pseudonymize_card(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a card number, preserving its first digit (the major industry identifier).

    Four groups that form a valid number match as a card regardless of what follows, so longer
    numbers also preserve whether their first 16 digits pass the Luhn check.
    """
    digits = _extract_digits(value)

    def build_card_number(account: int) -> str:
        payload = f"{digits[0]}{account:0{len(digits) - 2}d}"
        return payload + _luhn_check_digit(payload)

    def has_valid_card_prefix(account: int) -> bool:
        card = build_card_number(account)
        return len(card) > 16 and card[15] == _luhn_check_digit(card[:15])

    def preserves_prefix_validity(candidate: int) -> bool:
        return has_valid_card_prefix(candidate) == has_valid_card_prefix(account)

    account = int(digits[1:-1])
    if len(digits) > 19 or digits != build_card_number(account):
        return None
    if value != digits and has_valid_card_prefix(account):
        return None
    permuted_account = cipher.number(
        "card", account, 10 ** (len(digits) - 2), preserves_prefix_validity
    )
    return _replace_fields(value, build_card_number(permuted_account))


def _iban_check_digits(value: str) -> str:
    rearranged = (value[4:] + value[:2]).replace(" ", "")
    return (
        f"{98 - int(''.join(str(int(char, 36)) for char in rearranged)) * 100 % 97:02d}"
    )


def _pseudonymize_iban(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and all other letters."""
    if len(value.replace(" ", "")) < 15 or value[2:4] != _iban_check_digits(value):
        return None
    account = _extract_digits(value[4:])
    account = cipher.choices(f"iban {value[:2]}", account, [_DIGITS] * len(account))
    value = value[:4] + _replace_fields(value[4:], account)
    return value[:2] + _iban_check_digits(value) + value[4:]


def _pseudonymize_ssn(value: str, cipher: Feistel) -> str | None:
    def is_valid_ssn(number: int) -> bool:
        area = number // 10**6
        group = number // 10**4 % 100
        serial = number % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    if not is_valid_ssn(number := int(_extract_digits(value))):
        return None
    return _replace_fields(
        value, f"{cipher.number('ssn', number, 10**9, is_valid_ssn):09d}"
    )


def _pseudonymize_phone(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a phone number, preserving its prefix.

    The prefix is the leading 1 of a North American number, or the first two digits of any other.
    Area codes starting with 0 or 1 are unassigned and are permuted among themselves.
    """
    digits = _extract_digits(value)
    if re.match(r"\+[2-9]", value):
        tweak = f"phone {digits[:2]}"
        domains = [_DIGITS] * (len(digits) - 2)
    else:
        first_digit_domain = _DIGITS[:2] if digits[-10] in _DIGITS[:2] else _DIGITS[2:]
        tweak = "phone 1"
        domains = [first_digit_domain, *[_DIGITS] * 9]
    prefix = digits[: -len(domains)]
    number = digits[-len(domains) :]
    return _replace_fields(value, [*prefix, *cipher.choices(tweak, number, domains)])


def _pseudonymize_ip(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    try:
        octets = list(ipaddress.IPv4Address(value).packed)
    except ValueError:
        return None
    domains = [_OCTET_RANGES[len(octet)] for octet in value.split(".")]
    return _replace_fields(value, cipher.choices("ip", octets, domains), r"\d+")


def _pseudonymize_date(value: str, cipher: Feistel, day_first: bool) -> str | None:
    """Pseudonymize a date within its era.

    Preserves whether the day exceeds 12, so slash-separated dates parse in the same field order.
    """
    fields = re.findall(r"\w+", value)
    numbers = [
        _MONTHS.index(field) + 1 if field in _MONTHS else int(field) for field in fields
    ]
    if fields[0].isdigit() and len(fields[0]) == 4:
        order = "ymd"
    elif "/" in value:
        order = "dmy" if numbers[0] > 12 or day_first and numbers[1] <= 12 else "mdy"
    else:
        order = "dmy" if fields[0].isdigit() else "mdy"
    try:
        original_date = date(*(numbers[order.index(unit)] for unit in "ymd"))
    except ValueError:
        return None
    (era,) = (ordinals for ordinals in _ERAS if original_date.toordinal() in ordinals)

    def preserves_field_order(index: int) -> bool:
        return (date.fromordinal(era[index]).day > 12) == (original_date.day > 12)

    index = cipher.number(
        "date", era.index(original_date.toordinal()), len(era), preserves_field_order
    )
    new_date = date.fromordinal(era[index])
    has_month_name = " " in value
    width = 1 if has_month_name else min(map(len, fields))
    month = (
        _MONTHS[new_date.month - 1] if has_month_name else f"{new_date.month:0{width}d}"
    )
    new_fields = {
        "y": f"{new_date.year:04d}",
        "m": month,
        "d": f"{new_date.day:0{width}d}",
    }
    return _replace_fields(value, map(new_fields.get, order), r"\w+")


def _pseudonymize_email(value: str, cipher: Feistel) -> str:
    """Pseudonymize an email's local part, leaving the domain unchanged.

    Preserves the positions of uppercase letters, digits, punctuation and non-ASCII characters.
    """
    local_part, _, domain = value.partition("@")
    chars = list(map(_fold_case, local_part))
    alnum_indices = [index for index, char in enumerate(chars) if char.isalnum()]
    for chunk in itertools.batched(alnum_indices, _MAILBOX_CHUNK):
        original = [chars[index] for index in chunk]
        permuted = cipher.choices(
            f"email {domain.lower()}",
            original,
            list(map(_substitution_alphabet, original)),
        )
        for index, char in zip(chunk, permuted):
            chars[index] = char if local_part[index] == chars[index] else char.upper()
    return f"{''.join(chars)}@{domain}"


def _fold_case(char: str) -> str:
    """Lowercase a character only if uppercasing the result restores it."""
    return char.lower() if char.lower().upper() == char else char


def _substitution_alphabet(char: str) -> str:
    """Return the allowed substitutes for a case-folded letter or digit.

    These are the nearby code points with the same Unicode category and case behaviour.
    """
    if char.isascii():
        return _DIGITS if char.isdigit() else string.ascii_lowercase

    def classify_char(candidate: str) -> tuple[str, bool, bool]:
        has_uppercase = (
            candidate.upper() != candidate and candidate.upper().lower() == candidate
        )
        return (
            unicodedata.category(candidate),
            has_uppercase,
            _fold_case(candidate) == candidate,
        )

    block_start = ord(char) // _UNICODE_ROW * _UNICODE_ROW
    char_class = classify_char(char)
    block_chars = map(chr, range(block_start, block_start + _UNICODE_ROW))
    return "".join(
        candidate for candidate in block_chars if classify_char(candidate) == char_class
    )


_PSEUDONYMIZERS = {
    "email": _pseudonymize_email,
    "iban": _pseudonymize_iban,
    "card": _pseudonymize_card,
    "ssn": _pseudonymize_ssn,
    "phone": _pseudonymize_phone,
    "ip": _pseudonymize_ip,
    "date": _pseudonymize_date,
}
