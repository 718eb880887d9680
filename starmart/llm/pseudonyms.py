"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A value is first validated, so that only real candidates change: payment card numbers
by their check digit, phone numbers by their form, IP addresses by their octets, dates
by the calendar.  Its digits are then a number in the range of all values of that
format, and a keyed Feistel network permutes the range.  The pseudonym is again valid,
keeps the punctuation of the original, and is the same wherever the same value occurs,
however it is punctuated, so documents stay linked.  With the key the permutation can
be undone; without it the original cannot be found by trying all values.

Social-security numbers (3-2-4 digits), bank accounts (IBAN, by their check digits) and
IPv6 addresses are replaced alike.  Dates are written in numbers with a four-digit year, first or last, and ``-``, ``/`` or
``.`` between the parts.  03/04/1985 is read day first, 03/14/1985 month first; only the
latter cannot be undone, as its pseudonym may read either way.  Phones are grouped 3-3-4,
start with a zero and are grouped, or start with ``+`` and a country code and are grouped
in any way.  Ten digits in a row are left alone: most are no phones.

A NULL text stays NULL and an empty one empty; repeated rows change alike.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import re
import secrets
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

KINDS = ["card", "date", "email", "ip", "phone", "account", "person"]
_EMAIL = re.compile(r"[\w.%+-]+(?=@[\w-]+(?:\.[\w-]+)+)")
_DATE = "|".join(rf"\d{{4}}{s}\d\d{s}\d\d|\d\d?{s}\d\d?{s}\d{{4}}" for s in ("-", "/", r"\."))
_TEN_DIGITS = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}|[2-9]\d\d \d{3} \d{4}"
# dialled inside a country: a zero, an area and a number of two groups
_NATIONAL = r"0[1-9]\d{0,3}[ /-]\d{3,4}[ -]\d{3,4}"
_IPV6 = r"(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}"
_IBAN = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
# up to 15 digits; a zero in brackets is dialled inside the country only
_INTERNATIONAL = r"\+\d(?:(?:\(0\)|[ ()./-]){0,3}+\d){7,14}"
_COUNTRY = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
_FORMS = (
    r"(?<![\w.])(?:"
    rf"(?P<date>{_DATE})"
    r"|(?P<ip>\d{1,3}(?:\.\d{1,3}){3})"
    r"|(?P<person>\d{3}-\d\d-\d{4})"
    rf"|(?P<phone>{_TEN_DIGITS}|{_NATIONAL}|{_INTERNATIONAL})"
    r")(?!\w|[.-]\d)"
)
_FORM = re.compile(_FORMS)
_NUMBER = re.compile(_FORMS + r"|(?<![\w.])(?P<card>\d(?:[ -]?\d){12,18})(?!\w|\.\d)")
_LETTERED = re.compile(rf"(?<![\w:])(?:(?P<account>{_IBAN})|(?P<ip>{_IPV6}))(?![\w:])")
_ACCOUNT_START = re.compile(r"\b[A-Z]{2}\d\d ?[A-Z0-9]{4}")
# alphabets in which letters of a name are permuted
_ALPHABETS = ["0123456789", string.ascii_lowercase, string.ascii_uppercase, *("".join(map(chr, range(a, a + n))) for a, n in ((0x430, 32), (0x410, 32), (0x3B1, 25)))]
_PLACE = {c: (alphabet, i) for alphabet in _ALPHABETS for i, c in enumerate(alphabet)}
_CARD_GROUP = re.compile(r"[ -]?(\d{4,19})(?!\w|\.\d)")


def permute(value: int, size: int, key: bytes, label: str, inverse: bool = False) -> int:
    """Keyed permutation of ``range(size)``; ``label`` separates the formats."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def mix(number: int, turn: int) -> int:
        data = f"{label}:{size}:{turn}:{number}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=key, digest_size=32).digest(), "little") & mask

    while True:
        left, right = value >> half, value & mask
        if inverse:
            for turn in reversed(range(ROUNDS)):
                left, right = right ^ mix(left, turn), left
        else:
            for turn in range(ROUNDS):
                left, right = right, left ^ mix(right, turn)
        value = left << half | right
        if value < size:  # the network permutes a power of two; walk on until inside the range
            return value


def check_digit(digits: str) -> str:
    """The Luhn digit that completes ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced, in order."""
    fresh = iter(digits)
    return "".join(next(fresh) if c.isdigit() else c for c in pattern)


def _card(value: str, move: Callable[[int, int, str], int]) -> str | None:
    digits = re.sub(r"\D", "", value)
    if check_digit(digits[:-1]) != digits[-1] or not int(digits):
        return None
    body = str(move(int(digits[:-1]), 10 ** (len(digits) - 1), "card")).zfill(len(digits) - 1)
    return _refill(value, body + check_digit(body))


def _phone(value: str, move: Callable[[int, int, str], int]) -> str | None:
    value = value.replace("(0)", "(o)")
    digits = re.sub(r"\D", "", value)
    # the country code stays, the digits after it are the subscriber's
    n = 10 if re.fullmatch(_TEN_DIGITS, value) else len(digits) - _COUNTRY.match(digits).end()
    return _refill(value, digits[:-n] + str(move(int(digits[-n:]), 10**n, "phone")).zfill(n)).replace("(o)", "(0)")


def _ip(value: str, move: Callable[[int, int, str], int]) -> str | None:
    octets = [int(o) for o in value.split(".")]
    if max(octets) > 255:
        return None
    return ".".join(map(str, move(int.from_bytes(bytes(octets)), 1 << 32, "ip").to_bytes(4)))


def _date(value: str, move: Callable[[int, int, str], int]) -> str | None:
    separator = re.search(r"\D", value)[0]
    parts = value.split(separator)
    # places of year, month and day
    order = (0, 1, 2) if len(parts[0]) == 4 else (2, 0, 1) if int(parts[1]) > 12 else (2, 1, 0)
    try:
        day = dt.date(*(int(parts[i]) for i in order)).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    new = dt.date.fromordinal(FIRST_DAY + move(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"))
    for i, number in zip(order, (new.year, new.month, new.day), strict=True):
        parts[i] = str(number).zfill(len(parts[i]))
    return separator.join(parts)


def _letters(value: str, move: Callable[[int, int, str], int], label: str) -> str:
    """``value`` read as a number whose places are its letters and digits, permuted."""
    places = [_PLACE.get(c) for c in value]
    number, size = 0, 1
    for place in filter(None, places):
        number, size = number * len(place[0]) + place[1], size * len(place[0])
    number, out = move(number, size, label), []
    for c, place in zip(reversed(value), reversed(places), strict=True):
        if place:
            number, at = divmod(number, len(place[0]))
            c = place[0][at]
        out.append(c)
    return "".join(reversed(out))


def _person(value: str, move: Callable[[int, int, str], int]) -> str:
    return _refill(value, str(move(int(value.replace("-", "")), 10**9, "person")).zfill(9))


def _account(value: str, move: Callable[[int, int, str], int]) -> str | None:
    compact = value.replace(" ", "")
    if int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 != 1:
        return None
    body = _letters(compact[4:], move, "account")
    check = 98 - int("".join(str(int(c, 36)) for c in body + compact[:2] + "00")) % 97
    fresh = iter(f"{compact[:2]}{check:02}{body}")
    return "".join(c if c == " " else next(fresh) for c in value)


def _ipv6(value: str, move: Callable[[int, int, str], int]) -> str | None:
    try:
        number = int(ipaddress.IPv6Address(value))
    except ValueError:
        return None
    # a time such as 12:30:45 is no address, and neither are the loopback and unset ones
    return str(ipaddress.IPv6Address(move(number, 1 << 128, "ipv6"))) if number > 1 else None


_REPLACE = {"phone": _phone, "ip": _ip, "date": _date, "person": _person}


def _value_at(text: str, start: int, move: Callable[[int, int, str], int]) -> tuple[str, str, int] | None:
    """Kind, pseudonym and end of the valid value that starts at ``start``, whatever digits follow it."""
    if match := _FORM.match(text, start):
        new = _REPLACE[match.lastgroup](match[0], move)
        if new is not None:
            return match.lastgroup, new, match.end()
    end, n_digits = start, 0
    while n_digits < 19 and (group := _CARD_GROUP.match(text, end)):
        end, n_digits = group.end(), n_digits + len(group[1])
        if 13 <= n_digits <= 19 and (new := _card(text[start:end], move)):
            return "card", new, end
    return None


def _replace_numbers(text: str, counts: dict[str, int], move: Callable[[int, int, str], int]) -> str:
    out, done, at = [], 0, 0
    while match := _NUMBER.search(text, at):
        start, found = match.start(), None
        # a long row of digits can hold a value beside other numbers, so each group may start one
        for group in re.finditer(r"(?:^|(?<=[ -]))\d", match[0]) if match["card"] else [None]:
            start = match.start() + (group.start() if group else 0)
            if found := _value_at(text, start, move):
                break
        if not found and match["card"] and (new := _card(match[0], move)):
            start, found = match.start(), ("card", new, match.end())
        if found:
            kind, new, at = found
            counts[kind] += 1
            out += [text[done:start], new]
            done = at
        else:
            at = match.end() if match["card"] else match.start() + 1
    return "".join(out) + text[done:]


def pseudonymise(text: str, key: bytes, inverse: bool = False) -> tuple[str, dict[str, int]]:
    """``text`` with pseudonyms, and how many values of each kind were replaced."""
    counts = dict.fromkeys(KINDS, 0)

    def move(value: int, size: int, label: str) -> int:
        return permute(value, size, key, label, inverse)

    def counted(kind: str, old: str, new: str | None) -> str:
        counts[kind] += new not in (None, old)
        return old if new is None else new

    def lettered(match: re.Match) -> str:
        kind = match.lastgroup
        return counted(kind, match[0], (_account if kind == "account" else _ipv6)(match[0], move))

    if ":" in text or _ACCOUNT_START.search(text):
        # accounts go first, as their groups of digits look like cards
        kept = [(m.start(), m.end(), lettered(m)) for m in _LETTERED.finditer(text)]
        kept = [(start, end, new) for start, end, new in kept if new != text[start:end]]
    else:
        kept = []
    out, done = [], 0
    for start, end, new in [*kept, (len(text), len(text), "")]:
        out += [_replace_numbers(text[done:start], counts, move), new]
        done = end
    text = "".join(out)
    if "@" in text:
        text = _EMAIL.sub(lambda m: counted("email", m[0], _letters(m[0], move, "email")), text)
    return text, counts


def pseudonymise_documents(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` with pseudonyms, plus one count per kind, ``n_card`` and so on.

    Without a ``key`` a fresh one is made, which links values within this result only.
    The key travels with the task code and never shows in a query plan.
    """
    key = key or secrets.token_bytes(32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, dict.fromkeys(KINDS, 0)) if t is None else pseudonymise(t, key) for t in batch["text"].to_pylist()]
            counts = [pa.array([c[k] for _, c in done], pa.int32()) for k in KINDS]
            columns = [batch["doc_id"], pa.array([t for t, _ in done], pa.string()), *counts]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", *[f"n_{k}" for k in KINDS]])

    schema = "doc_id long, text string, " + ", ".join(f"n_{k} int" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
