"""Format-preserving pseudonyms for personal data in texts.

A value is recognised by its pattern and checked (card and account numbers by
their check digits, dates by the calendar). Its free characters are read as
one number below the size of the format, which a keyed permutation maps to
another; check digits are computed anew. The same value therefore gets the
same pseudonym in every document, and no two values share one.
"""

from __future__ import annotations

import hashlib
import math
import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tarmac.llm.texts import documents

ROUNDS = 8


class Permutation:
    """A keyed permutation of 0 .. size - 1 that moves every value.

    A Feistel network permutes the pairs (a, b) with a, b < side; values
    outside the size are mapped again until they fall inside. Between the
    network and its inverse the value moves on by one, so none stays.
    """

    def __init__(self, key: bytes, purpose: str, size: int):
        self.key, self.purpose, self.size = key, purpose.encode(), size
        self.side = math.isqrt(size - 1) + 1

    def _noise(self, turn: int, half: int) -> int:
        data = self.purpose + b"|%d|%d|%d" % (self.size, turn, half)
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=40).digest())

    def _network(self, value: int, back: bool) -> int:
        while True:
            a, b = divmod(value, self.side)
            for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
                if back:
                    a, b = (b - self._noise(turn, a)) % self.side, a
                else:
                    a, b = b, (a + self._noise(turn, b)) % self.side
            value = a * self.side + b
            if value < self.size:
                return value

    def __call__(self, value: int) -> int:
        if self.size < 2:
            return value
        return self._network((self._network(value, False) + 1) % self.size, True)


def luhn_digit(payload: str) -> str:
    """The check digit that makes a card number valid."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(payload))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def account_digits(country: str, rest: str) -> str:
    """The two check digits of an international bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in rest + country + '00')) % 97:02d}"


def _refill(shape: str, fresh: str, free: str) -> str:
    """Put new characters where ``shape`` has characters matching ``free``."""
    new = iter(fresh)
    return re.sub(free, lambda _: next(new), shape)


def _characters(text: str, key: bytes, purpose: str, free: str = "[0-9A-Za-z]") -> str:
    """Permute digits among digits and letters among letters of their case."""
    found = re.findall(free, text)
    bases = [10 if c.isdigit() else 26 for c in found]
    value = 0
    for c, base in zip(found, bases, strict=True):
        value = value * base + (int(c) if base == 10 else ord(c.lower()) - 97)
    value = Permutation(key, f"{purpose}{bases}", math.prod(bases))(value)
    fresh = []
    for c, base in zip(reversed(found), reversed(bases), strict=True):
        value, part = divmod(value, base)
        new = str(part) if base == 10 else chr(97 + part)
        fresh.append(new.upper() if c.isupper() else new)
    return _refill(text, "".join(reversed(fresh)), free)


def _email(value: str, key: bytes) -> str | None:
    name, _, domain = value.rpartition("@")
    return f"{_characters(name, key, 'email ' + domain.lower())}@{domain}"


def _card(value: str, key: bytes) -> str | None:
    digits = re.sub("[^0-9]", "", value)
    if luhn_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
        return None
    payload = _characters(digits[:-1], key, "card")
    return _refill(value, payload + luhn_digit(payload), "[0-9]")


def _account(value: str, key: bytes) -> str | None:
    plain = value.replace(" ", "")
    country, check, rest = plain[:2], plain[2:4], plain[4:]
    if len(plain) < 15 or account_digits(country, rest) != check:
        return None
    fresh = _characters(rest, key, "account " + country)
    return country + _refill(value[2:], account_digits(country, fresh) + fresh, "[0-9A-Z]")


#: Country calling codes of one and two digits; all others have three.
CALLING_CODES = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"


def _phone(value: str, key: bytes) -> str | None:
    """Permute the national number, however it is grouped. One without a country
    code is North American. The trunk zero in brackets is no part of it."""
    country, trunk, number = re.fullmatch(rf"(\+(?:{CALLING_CODES}|\d{{3}})|)([ .-]?\(0\)|)(.*)", value).groups()
    if not 7 <= len(re.findall(r"\d", number)) <= 14:
        return None
    return country + trunk + _characters(number, key, f"phone {country or '+1'}")


def _address(value: str, key: bytes) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    fresh = Permutation(key, "address", 1 << 32)(int.from_bytes(bytes(parts)))
    return ".".join(map(str, fresh.to_bytes(4)))


def _identity(value: str, key: bytes) -> str | None:
    area, group, serial = (int(p) for p in value.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    # The 898 area numbers are 1-899 without 666.
    at = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(Permutation(key, "identity", 898 * 99 * 9999)(at), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def _date(value: str, key: bytes) -> str | None:
    a, mark, b, _, c = re.split("([-/.])", value)
    year, month, day = (a, b, c) if len(a) == 4 else (c, b, a)
    swapped = False
    try:
        known = date(int(year), int(month), int(day))
    except ValueError:
        try:  # month first
            known, swapped = date(int(year), int(day), int(month)), True
        except ValueError:
            return None
    if not FIRST_DAY <= known.toordinal() <= LAST_DAY or len(a) == 4 and swapped:
        return None
    fresh = date.fromordinal(FIRST_DAY + Permutation(key, "date", LAST_DAY - FIRST_DAY + 1)(known.toordinal() - FIRST_DAY))
    if len(a) == 4:
        return f"{fresh:%Y}{mark}{fresh:%m}{mark}{fresh:%d}"
    return f"{fresh:%m}{mark}{fresh:%d}{mark}{fresh:%Y}" if swapped else f"{fresh:%d}{mark}{fresh:%m}{mark}{fresh:%Y}"


def _secret(assigned: str, key: bytes) -> str | None:
    start, value = re.fullmatch(r"""(["']? ?[=:] ?["']?)(.*)""", assigned).groups()
    return start + _secret_value(value, key)


def _secret_value(value: str, key: bytes) -> str:
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", value):  # stays hexadecimal
        fresh = Permutation(key, "hex", 16 ** len(value))(int(value, 16))
        return f"{fresh:0{len(value)}{'x' if value.islower() or value.isdigit() else 'X'}}"
    return _characters(value, key, "secret")


#: How many characters an account number has in each country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Numbers of the length that their country has, then any others."""
    known = []
    for length, countries in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        known.append(rf"(?:{countries.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else ""))
    other = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}\d{{2}})(?:(?:{'|'.join(known)})(?![A-Za-z0-9])|{other}(?![A-Za-z0-9]))"


#: What follows the name of a secret: a sign, then a quoted value, or a bare one
#: that has letters and digits. A bare value after "key:" may be plain prose.
SECRET = (
    r"""(?=["' =:])(?i:(?<=token)|(?<=secret)|(?<=password)|(?<=passwd)|(?<=key))["']? ?"""
    r"""(?:[=:] ?(?:"[\w+/=.-]{8,}(?=")|'[\w+/=.-]{8,}(?='))"""
    r"""|(?:=|(?i:(?<=[_-]key)|(?<!key)):) ?(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{8,})"""
)

#: Kind, pattern and pseudonym function, in the order in which they are tried
#: at one place of a text. A function returns None for an invalid value.
KINDS: tuple[tuple[str, str, Callable[[str, bytes], str | None]], ...] = (
    ("email", r"[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", _email),
    ("account", _account_pattern(), _account),
    ("secret", SECRET, _secret),
    ("date", r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{2}(?P<mark>[-/.])\d{2}(?P=mark)\d{4})(?![\d/-]|\.\d)", _date),
    ("identity", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _identity),
    ("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)", _address),
    ("card", r"(?<!\d)(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{4}(?P<space>[ -])\d{6}(?P=space)\d{5})(?!\d)", _card),
    ("phone", r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)|\+[2-9]\d{0,2}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?(?!\d{1,3}\.\d)\d{2,4}){2,4}(?!\d)|(?<![\d-])(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}(?![\d-])", _phone),
)
PATTERN = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern, _ in KINDS))
FUNCTIONS = {kind: function for kind, _, function in KINDS}

#: What every value has: a digit, an at sign or a quoted secret.
POSSIBLE = r"""[0-9@]|[=:] ?["']"""

#: The session setting that holds the key.
KEY_SETTING = "spark.tarmac.pseudonymKey"


def pseudonymise(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with pseudonyms, and the kind of each replaced value."""
    kinds: list[str] = []
    parts: list[str] = []
    at = done = 0
    while match := PATTERN.search(text, at):
        kind = next(k for k in FUNCTIONS if match[k] is not None)
        fresh = FUNCTIONS[kind](match[0], key)
        if fresh is None:
            # What only looks like an account number can hold other values.
            at = match.start() + 4 if kind == "account" else match.end()
            continue
        kinds.append(kind)
        parts += text[done : match.start()], fresh
        at = done = match.end()
    return "".join([*parts, text[done:]]), kinds


def session_key(spark: SparkSession) -> str:
    """The key that the session sets. Without one, a new key is drawn: equal
    values then stay linked within this run only, and nobody can reverse them."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def with_pseudonyms(docs: DataFrame, key: str, name: str = "private") -> DataFrame:
    """Replace personal data in ``text`` and add an array column with the kind
    of each replaced value, in text order.

    ``key`` must be at most 64 bytes; whoever has it can reverse the
    pseudonyms. A null text stays null. Other columns stay as they are; one
    already called ``name`` is replaced.
    """
    secret = key.encode()

    @arrow_udf("text string, kinds array<string>")
    def swap(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            texts, kinds = part.to_pylist(), [[] for _ in part]
            possible = pc.fill_null(pc.match_substring_regex(part, POSSIBLE), False)
            for i in pc.indices_nonzero(possible).to_pylist():
                texts[i], kinds[i] = pseudonymise(texts[i], secret)
            yield pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(kinds, pa.list_(pa.string()))], ["text", "kinds"])

    swapped = docs.withColumn(name, swap(F.col("text").cast("string")))
    return swapped.withColumns({"text": F.col(f"{name}.text"), name: F.col(f"{name}.kinds")})


def private_documents(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms, under
    ``key`` or else the session's."""
    docs = with_pseudonyms(documents(spark, source_dir).select("doc_id", "text"), key or session_key(spark))
    return docs.select("doc_id", "text", F.size("private").alias("n_replaced"), F.array_sort(F.array_distinct("private")).alias("kinds"))
