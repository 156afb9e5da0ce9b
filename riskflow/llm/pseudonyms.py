"""Pseudonyms that keep the format of what they replace.

Phone and card numbers, social security numbers, IBANs, IP addresses, dates and the local parts of e-mail addresses
are checked for validity, read as a whole number within their format's range, and permuted in that range by a keyed
Feistel network. The result is again a valid value of the same format. Under one key a value has one pseudonym, so it stays
linked across documents, and no value is its own pseudonym.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.sources.tables import read_table

ROUNDS = 8
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])([A-Za-z0-9._%+-]{1,64})(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})")
_NUMBER = re.compile(
    r"(?<![\w.+-])(?:(?P<ip>\d{1,3}(?:\.\d{1,3}){3})|(?P<iso_date>\d{4}-\d\d-\d\d)|(?P<day_first>\d\d?[./]\d\d?[./]\d{4})"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})|(?P<card>\d(?:[ -]?\d){12,18})"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4})"
    r"|(?P<iban>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?))"
    # The time may follow a date directly: 2021-02-28T10:00.
    r"(?(iso_date)(?!(?!T\d)\w|[.-]\d)|(?!\w|[.-]\d))")
#: Country calling codes of one and two digits; all others have three.
_CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49",
                  "51", "52", "53", "54", "55", "56", "57", "58", "60", "61", "62", "63", "64", "65", "66", "81", "82", "84", "86",
                  "90", "91", "92", "93", "94", "95", "98")
#: Short numbers before what may be a card number.
_BEFORE_CARD = re.compile(r"(?:\d{1,3} )+(?=\d{4})")


class Permutation:
    """A keyed permutation of the numbers below any ``size``, without fixed points from size 2 on."""

    def __init__(self, key: bytes, kind: str):
        self._key, self._kind = key, kind.encode()

    def _part(self, i: int, half: int, size: int) -> int:
        seed = b"%b|%d|%d|%d" % (self._kind, size, i, half)
        return int.from_bytes(blake2b(seed, key=self._key, digest_size=16).digest())

    def _walk(self, x: int, size: int, back: bool) -> int:
        side = isqrt(size - 1) + 1
        while True:
            left, right = divmod(x, side)
            for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
                if back:
                    left, right = (right - self._part(i, left, size)) % side, left
                else:
                    left, right = right, (left + self._part(i, right, size)) % side
            x = left * side + right
            if x < size:  # else outside the range: permute on until back inside
                return x

    def __call__(self, x: int, size: int) -> int:
        if size < 2:
            return x
        return self._walk((self._walk(x, size, False) + 1) % size, size, True)


def _luhn(digits: str) -> int:
    """The check digit of a card number without one."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _fill(shape: str, characters: str) -> str:
    """``shape`` with its letters and digits replaced in order."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def _alphabet(c: str) -> str:
    return next((a for a in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in a), c)


def _permute_text(text: str, permute: Permutation) -> str:
    """Replace digits by digits and letters by letters of the same case."""
    x, size, bases = 0, 1, [_alphabet(c) for c in text]
    for c, base in zip(text, bases, strict=True):
        x, size = x * len(base) + base.index(c), size * len(base)
    x, out = permute(x, size), []
    for base in reversed(bases):
        x, i = divmod(x, len(base))
        out.append(base[i])
    return "".join(reversed(out))


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _permute_ssn(digits: str, permute: Permutation) -> str | None:
    """A social security number for another; taxpayer numbers, which start with 9, stay among themselves."""
    area, group, serial = int(digits[:3]), int(digits[3:5]), int(digits[5:])
    if area >= 900:
        return f"9{permute(int(digits[1:]), 10 ** 8):08d}"
    if area in (0, 666) or not group or not serial:
        return None
    place = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    place, serial = divmod(permute(place, 898 * 99 * 9999), 9999)
    area, group = divmod(place, 99)
    return f"{area + 1 + (area >= 665):03d}{group + 1:02d}{serial + 1:04d}"


def _replace_number(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of a value, or None if the value is not valid."""
    permute = Permutation(key, kind)
    plain = "".join(filter(str.isalnum, value))
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32).to_bytes(4))) if max(parts) < 256 else None
    if kind in ("iso_date", "day_first"):
        a, b, c = (int(p) for p in re.split(r"[-./]", value))
        # What cannot be day first, such as 12/25/2020, is read month first.
        month_first = kind == "day_first" and b > 12
        try:
            day = date(*((a, b, c) if kind == "iso_date" else (c, a, b) if month_first else (c, b, a))).toordinal()
        except ValueError:
            return None
        if not _FIRST_DAY <= day <= _LAST_DAY:
            return None
        # Both formats share one permutation: a date stays linked however it is written.
        day = date.fromordinal(_FIRST_DAY + Permutation(key, "date")(day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1))
        between = re.search(r"[-./]", value)[0]
        if kind == "iso_date":
            return day.isoformat()
        return day.strftime(f"%m{between}%d{between}%Y" if month_first else f"%d{between}%m{between}%Y")
    if kind == "card":
        if _luhn(plain[:-1]) != int(plain[-1]):
            return None
        body = _permute_text(plain[:-1], permute)
        return _fill(value, f"{body}{_luhn(body)}")
    if kind == "iban":
        if _iban_check(plain[:2], plain[4:]) != plain[2:4]:
            return None
        account = _permute_text(plain[4:], permute)
        return _fill(value, plain[:2] + _iban_check(plain[:2], account) + account)
    if kind == "phone":
        if not 7 <= len(plain) <= 15:
            return None
        country = 0 if value[0] != "+" else next((n for n in (1, 2) if plain[:n] in _CALLING_CODES), 3)
        return _fill(value, plain[:country] + _permute_text(plain[country:], permute))
    new = _permute_ssn(plain, permute)
    return new and _fill(value, new)


def _card_prefixes(value: str) -> Iterator[str]:
    """Shorter card numbers that digits such as an expiry date or a security code may follow, longest first."""
    for separator in reversed(list(re.finditer("[ -]", value))):
        prefix = value[:separator.start()]
        # Rows of small numbers are no card.
        if sum(map(str.isdigit, prefix)) >= 13 and min(map(len, re.split("[ -]", prefix))) >= 3:
            yield prefix


def replacer(key: bytes) -> Callable[[str], tuple[str, list[str]]]:
    """A function from a text to the text with pseudonyms and the kinds that it replaced."""
    number = lru_cache(1 << 16)(lambda kind, value: _replace_number(kind, value, key))
    local = lru_cache(1 << 16)(lambda value: _permute_text(value, Permutation(key, "email")))

    def replace(text: str) -> tuple[str, list[str]]:
        kinds: list[str] = []

        def one_email(match: re.Match) -> str:
            kinds.append("email")
            return local(match[1]) + match[2]

        if "@" in text:
            text = _EMAIL.sub(one_email, text)
        out, done, at = [], 0, 0
        while match := _NUMBER.search(text, at):
            kind, value, at = match.lastgroup, match[0], match.end()
            new = number(kind, value)
            if new is None and kind == "card":
                for prefix in _card_prefixes(value):
                    if new := number(kind, prefix):
                        at = match.start() + len(prefix)
                        break
                else:
                    if before := _BEFORE_CARD.match(value):
                        at = match.start() + before.end()
            if new is not None:
                out += text[done:match.start()], new
                kinds.append(kind)
                done = at
        return "".join([*out, text[done:]]), kinds

    return replace


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``pseudonyms``: the kinds replaced in it, one per value.

    A column ``pseudonyms`` of ``docs`` is replaced. Null and empty texts stay as they are. Invalid values, such as
    card numbers with a wrong check digit or dates that do not exist, are left alone.
    """
    columns = [f for f in docs.schema.fields if f.name != "pseudonyms"]
    at = [f.name for f in columns].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace = replacer(key)
        for batch in batches:
            done = [(None, []) if t is None else replace(t) for t in batch["text"].to_pylist()]
            arrays = list(batch.columns)
            arrays[at] = pa.array([t for t, _ in done], pa.string())
            yield pa.RecordBatch.from_arrays([*arrays, pa.array([k for _, k in done], pa.list_(pa.string()))],
                                             [*batch.schema.names, "pseudonyms"])

    schema = docs.select([f.name for f in columns]).withColumn("pseudonyms", F.array().cast("array<string>")).schema
    return docs.select([f.name for f in columns]).mapInArrow(run, schema)


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` with pseudonyms.

    The key is the session's ``spark.riskflow.pseudonymKey``. Without one, a random key links values within this result only.
    """
    key = spark.conf.get("spark.riskflow.pseudonymKey", "")
    return pseudonymise(read_table(spark, root, "documents"), key.encode() or secrets.token_bytes(32))
