"""Pseudonyms for personal numbers, dates and addresses in texts.

A keyed Feistel network permutes the values of each format among themselves: a
valid card number becomes another valid card number, a date another date. Equal
values get equal pseudonyms in all documents, different values different ones,
and nothing is looked up or stored.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolens.llm.tables import BATCH_ROWS, read_table

#: Session setting with the secret key. Without it each call draws a key of its own.
KEY_SETTING = "spark.ferrolens.pseudonyms.key"
ROUNDS = 10
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
#: Country codes of telephone numbers with one and two digits; all others have three.
SHORT_CODES = re.compile("[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")

EMAIL = re.compile(r"(?<![\w.%+-])(?P<name>[\w.%+-]++)@(?P<domain>[\w-]+(?:\.[\w-]+)+)")
NUMBERS = re.compile(r"""(?<![\w.+-])(?:
    (?P<iso_date>\d{4}-\d\d-\d\d)
  | (?P<date>\d\d?(?P<between>[/.])\d\d?(?P=between)\d{4})
  | (?P<ip>\d{1,3}(?:\.\d{1,3}){3})
  | (?P<ssn>\d{3}-\d\d-\d{4})
  | (?P<card>\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})
  | (?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}
             |\(\d{3}\)[ ]?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})
  | (?P<iban>[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)
)(?!\w|[.-]\d)""", re.VERBOSE)


def permuted(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """The image of ``value`` under a keyed permutation of 0 to size - 1, or with ``back`` its origin.

    Permutes a square of pairs that holds all values, and again while the result is none of them.
    """
    side = isqrt(size - 1) + 1
    width = (side.bit_length() + 7) // 8
    blocks = -(-(width + 8) // blake2b.MAX_DIGEST_SIZE)
    steps = [[blake2b(f"{kind}:{size:x}:{i}".encode() + bytes(block), key=key, digest_size=min(width + 8, blake2b.MAX_DIGEST_SIZE))
              for block in range(blocks)] for i in range(ROUNDS)]

    def step(number: int, half: int) -> int:
        data, digests = half.to_bytes(width, "big"), b""
        for start in steps[number]:
            mixed = start.copy()
            mixed.update(data)
            digests += mixed.digest()
        return int.from_bytes(digests, "big")

    while True:
        left, right = divmod(value, side)
        for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
            left, right = ((right - step(i, left)) % side, left) if back else (right, (left + step(i, right)) % side)
        value = left * side + right
        if value < size:
            return value


def digits_of(text: str) -> str:
    return re.sub(r"\D", "", text)


def in_form(form: str, characters: str) -> str:
    """Put new characters in the places of the letters and digits of ``form``."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in form)


def check_digit(digits: str) -> str:
    """The digit that makes a card number valid (Luhn)."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def other_digits(digits: str, key: bytes, kind: str) -> str:
    return str(permuted(int(digits), 10 ** len(digits), key, kind)).zfill(len(digits))


def other_card(text: str, key: bytes) -> str | None:
    digits = digits_of(text)
    if check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    new = other_digits(digits[:-1], key, "card")
    return in_form(text, new + check_digit(new))


def other_phone(text: str, key: bytes) -> str | None:
    """Keeps the country code and a zero in brackets; the same number has one pseudonym however it is spaced."""
    text = text.replace("(0)", "(°)")
    digits = digits_of(text)
    if not 8 <= len(digits) <= 15:
        return None
    code = SHORT_CODES.match(digits)
    kept = 0 if text[0] != "+" else len(code[0]) if code else 3
    return in_form(text, digits[:kept] + other_digits(digits[kept:], key, "phone")).replace("(°)", "(0)")


def other_ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    new = permuted(int.from_bytes(bytes(parts), "big"), 2 ** 32, key, "ip")
    return ".".join(map(str, new.to_bytes(4, "big")))


def other_ssn(text: str, key: bytes) -> str | None:
    """Areas 000, 666 and from 900, group 00 and serial 0000 aren't given out."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permuted(number, 898 * 99 * 9999, key, "ssn"), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def other_day(year: int, month: int, day: int, key: bytes) -> date | None:
    """Days after the 12th stay after the 12th: written behind the month, they can't be taken for another date."""
    try:
        number = date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    size = LAST_DAY - FIRST_DAY + 1
    if not 0 <= number < size:
        return None
    while True:
        number = permuted(number, size, key, "date")
        new = date.fromordinal(FIRST_DAY + number)
        if (new.day > 12) == (day > 12):
            return new


def other_iso_date(text: str, key: bytes) -> str | None:
    new = other_day(*map(int, text.split("-")), key)
    return new and new.isoformat()


def other_date(text: str, key: bytes) -> str | None:
    """Day before month, or month before day where only that is a date."""
    between = "/" if "/" in text else "."
    first, second, year = map(int, text.split(between))
    if new := other_day(year, second, first, key):
        return between.join((f"{new.day:02}", f"{new.month:02}", str(new.year)))
    new = other_day(year, first, second, key)
    return new and between.join((f"{new.month:02}", f"{new.day:02}", str(new.year)))


def iban_rest(country: str, check: str, account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account + country + check)) % 97


def other_iban(text: str, key: bytes) -> str | None:
    """Keeps the country and which places of the account are letters."""
    plain = text.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if not 15 <= len(plain) <= 34 or iban_rest(country, plain[2:4], account) != 1:
        return None
    sizes = [26 if c.isalpha() else 10 for c in account]
    number, size = 0, 1
    for c, s in zip(account, sizes):
        number, size = number * s + (ord(c) - 65 if s == 26 else int(c)), size * s
    number, new = permuted(number, size, key, "iban" + "".join("a" if s == 26 else "0" for s in sizes)), []
    for s in reversed(sizes):
        number, place = divmod(number, s)
        new.append(chr(65 + place) if s == 26 else str(place))
    account = "".join(reversed(new))
    return in_form(text, f"{country}{98 - iban_rest(country, '00', account):02}{account}")


def other_email(name: str, domain: str, key: bytes) -> str:
    """Another name at the same domain; upper and lower case are one address."""
    data = name.lower().encode("utf-8", "surrogatepass").rjust(8, b"\0")
    number = permuted(int.from_bytes(data, "big"), 256 ** len(data), key, "email " + domain.lower())
    return f"u{number:x}@{domain}"


CHANGES: dict[str, Callable[[str, bytes], str | None]] = {
    "iso_date": other_iso_date, "date": other_date, "ip": other_ip, "ssn": other_ssn, "card": other_card,
    "phone": other_phone, "iban": other_iban}


def with_pseudonyms(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values it has lost."""
    count = 0

    def number(found: re.Match) -> str:
        nonlocal count
        kind = next(k for k in CHANGES if found[k] is not None)
        new = CHANGES[kind](found[0], key)
        count += new is not None
        return found[0] if new is None else new

    def email(found: re.Match) -> str:
        nonlocal count
        count += 1
        return other_email(found["name"], found["domain"], key)

    text = NUMBERS.sub(number, text)
    return (EMAIL.sub(email, text) if "@" in text else text), count


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal values in whole texts and add ``replaced``, their number.

    Card numbers, IBANs, social security numbers, addresses of the internet
    protocol and dates are replaced only if valid. Null texts stay null, and
    texts without personal values stay as they are, byte for byte.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("text string, replaced int")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for start in range(0, len(texts), BATCH_ROWS):
                yield pd.DataFrame([(None, 0) if t is None else with_pseudonyms(t, secret)
                                    for t in texts[start:start + BATCH_ROWS]], columns=["text", "replaced"])

    kept = [c for c in docs.columns if c != "replaced"]
    return (docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("own"), replace(F.col(text_col)).alias("new"))
            .select(*(F.col("new.text" if c == text_col else f"own.`{c}`").alias(c) for c in kept), "new.replaced"))


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder with pseudonyms for personal values."""
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymise(read_table(spark, folder, "documents"), key)
