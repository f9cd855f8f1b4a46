"""Format-preserving pseudonyms for personal data.

Card, account, phone and identity numbers, network addresses, dates, mail addresses and
secret tokens are replaced by values of the same format.  A value is numbered within its
format and the number is permuted by a keyed Feistel network, so under one key equal values
get equal pseudonyms in every document, different values get different ones, and the holder
of the key can undo them.  Card and account numbers count only with a right check digit, and keep one.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import tables

#: Setting that names the secret key; without it every run draws a new one.
KEY_SETTING = "spark.shelfwise.pseudonymKey"
ROUNDS = 8

#: Characters that are permuted among themselves; those of other scripts follow from ``alphabet``.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ")
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

#: What is found, in order of preference where several formats could match at one place.
FORMATS = {
    "email": r"[^\W_][\w.+%-]{0,63}@(?:[^\W_][\w-]{0,62}\.)+[^\W\d_]{2,24}",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\w]|\.\d)",
    "date": r"(?<![\w.-])(?:(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])[./](?:0[1-9]|1[0-2])[./](?:19|20)\d\d)(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    "secret": r"(?<!\w)(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|(?:gh[pousr]|sk|pk|xox[abp])[_-]\w{16,})(?!\w)",
    "identity": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<!\w)(?:\d{13,19}|\d{4}(?: \d{4}){3}(?: \d{3})?|\d{4}(?:-\d{4}){3}(?:-\d{3})?|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
}
_ANY = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern in FORMATS.items()))
#: Every match of a format holds a match of this; keys and hexadecimal tokens need not have a digit.
_HINT = re.compile(r"\d[\d .()-]{5}|@|\d[^\W_]{3}|[^\W_]{3}\d|AKIA[A-Z]|(?:gh[pousr]|sk|pk|xox[abp])[_-]\w{16}|[a-f]{32}|[A-F]{32}")


@lru_cache(maxsize=10_000)
def alphabet(character: str) -> str | None:
    """The letters or digits that a character is permuted with: those of its kind among the 128 around it."""
    if not character.isalnum():
        return None
    block, kind = ord(character) & ~127, unicodedata.category(character)
    return next((a for a in ALPHABETS if character in a), None) or "".join(
        c for c in map(chr, range(block, block + 128)) if unicodedata.category(c) == kind and not any(c in a for a in ALPHABETS))


def _mixed(text: str, bits: int, key: bytes) -> int:
    """``bits`` pseudo-random bits that depend on all of ``text``."""
    blocks = [hashlib.blake2b(f"{text}|{i}".encode(), key=key).digest() for i in range(-(-bits // 512))]
    return int.from_bytes(b"".join(blocks), "big") & ((1 << bits) - 1)


def permute(value: int, size: int, key: bytes, tweak: str, *, undo: bool = False) -> int:
    """A keyed permutation of 0 .. size-1: a balanced Feistel network, walked until it lands in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    while True:
        left, right = value >> half, value & ((1 << half) - 1)
        for i in reversed(range(ROUNDS)) if undo else range(ROUNDS):
            known = left if undo else right
            mixed = (right if undo else left) ^ _mixed(f"{tweak}|{size:x}|{i}|{known:x}", half, key)
            left, right = (mixed, left) if undo else (right, mixed)
        value = left << half | right
        if value < size:
            return value


def permute_text(text: str, key: bytes, tweak: str, *, undo: bool = False) -> str:
    """Permute the letters and digits of a text within their alphabets; other characters stay."""
    alphabets = [alphabet(c) for c in text]
    value, size = 0, 1
    for c, letters in zip(text, alphabets, strict=True):
        if letters:
            value, size = value * len(letters) + letters.index(c), size * len(letters)
    if size == 1:
        return text
    value = permute(value, size, key, tweak, undo=undo)
    out = []
    for c, letters in zip(reversed(text), reversed(alphabets), strict=True):
        if letters:
            value, i = divmod(value, len(letters))
            c = letters[i]
        out.append(c)
    return "".join(reversed(out))


def _fill(pattern: str, characters: str) -> str:
    """Put new characters in the place of a text's letters and digits."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in pattern)


def luhn(digits: str) -> int:
    """The check sum of a card number modulo 10; 0 for a valid one."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _card(text: str, key: bytes, undo: bool) -> str:
    body = permute_text(_digits(text)[:-1], key, "card", undo=undo)
    return _fill(text, body + str(-luhn(body + "0") % 10))


def iban_remainder(compact: str) -> int:
    """An account number's value modulo 97; 1 for a valid one."""
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97


def _iban(text: str, key: bytes, undo: bool) -> str:
    compact = text.replace(" ", "")
    body = permute_text(compact[4:], key, "iban" + compact[:2], undo=undo)
    return _fill(text, f"{compact[:2]}{98 - iban_remainder(compact[:2] + '00' + body):02}{body}")


def _ip(text: str, key: bytes, undo: bool) -> str:
    value = int.from_bytes(bytes(map(int, text.split("."))), "big")
    return ".".join(map(str, permute(value, 1 << 32, key, "ip", undo=undo).to_bytes(4, "big")))


def _date(text: str, key: bytes, undo: bool) -> str:
    style = "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[5]}%Y"
    try:
        day = datetime.datetime.strptime(text, style).toordinal()
    except ValueError:  # 31 February
        return text
    return datetime.date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date", undo=undo)).strftime(style)


def _email(text: str, key: bytes, undo: bool) -> str:
    name, _, domain = text.rpartition("@")
    return f"{permute_text(name, key, 'email' + domain.lower(), undo=undo)}@{domain}"


def _phone(text: str, key: bytes, undo: bool) -> str:
    country = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d\d|", text)[0]
    return country + permute_text(text[len(country):], key, "phone" + country, undo=undo)


def _secret(text: str, key: bytes, undo: bool) -> str:
    prefix = re.match(r"AKIA|(?:gh[pousr]|sk|pk|xox[abp])[_-]|", text)[0]
    rest = text[len(prefix):]
    if not prefix:  # hexadecimal stays hexadecimal
        value = permute(int(rest, 16), 16 ** len(rest), key, "secret", undo=undo)
        return f"{value:0{len(rest)}{'X' if rest.upper() == rest and not rest.isdigit() else 'x'}}"
    return prefix + permute_text(rest, key, "secret", undo=undo)


def _identity(text: str, key: bytes, undo: bool) -> str:
    return permute_text(text, key, "identity", undo=undo)


PERMUTED: dict[str, Callable[[str, bytes, bool], str]] = {
    "email": _email, "ip": _ip, "date": _date, "iban": _iban, "secret": _secret, "identity": _identity, "card": _card, "phone": _phone}


_GROUP = re.compile(r"[^ -]+")
#: Formats with a check digit: whether it is right, and the fewest characters.
CHECKED: dict[str, tuple[Callable[[str], bool], int]] = {
    "card": (lambda text: 13 <= len(_digits(text)) <= 19 and luhn(_digits(text)) == 0, 13),
    "iban": (lambda text: text[:2].isalpha() and text[2:4].isdigit() and iban_remainder(text.replace(" ", "")) == 1, 12)}


@lru_cache(maxsize=50_000)
def pseudonym(kind: str, text: str, key: bytes, undo: bool = False) -> str:
    """The pseudonym of one value, or with ``undo`` the value of a pseudonym."""
    return PERMUTED[kind](text, key, undo)


def _valid(kind: str, text: str) -> tuple[int, int] | None:
    """Start and end of the value inside a match; None where its check digit rules it out.

    Numbers next to each other can match as one, so every run of whole groups of digits is tried, longer ones first.
    """
    if kind not in CHECKED:
        return 0, len(text)
    right, least = CHECKED[kind]
    starts, ends = ([m.start() for m in _GROUP.finditer(text)], [m.end() for m in _GROUP.finditer(text)])
    parts = [(a, b) for a in starts for b in ends if b - a >= least]
    return next((p for p in sorted(parts, key=lambda p: (p[0] - p[1], p[0])) if right(text[p[0]: p[1]])), None)


def pseudonymize(text: str, key: bytes, *, undo: bool = False) -> tuple[str, list[tuple[int, int, str]]]:
    """The text with pseudonyms, and (start, end, kind) of each in the new text."""
    if not _HINT.search(text):
        return text, []
    out, spans, at, length, look = [], [], 0, 0, 0
    while match := _ANY.search(text, look):
        value = _valid(match.lastgroup, match[0])
        if value is None:
            look = match.start() + _GROUP.match(match[0]).end()
            continue
        start, end = match.start() + value[0], match.start() + value[1]
        new = pseudonym(match.lastgroup, text[start:end], key, undo)
        out += [text[at:start], new]
        length += start - at + len(new)
        spans.append((length - len(new), length, match.lastgroup))
        at = look = end
    return "".join([*out, text[at:]]) if out else text, spans


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def session_key(spark: SparkSession) -> bytes:
    """The secret key from the session's settings, or a new one that lasts for the jobs defined with it."""
    return hashlib.blake2b((spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)).encode(), digest_size=32).digest()


def replace_private_data(texts: DataFrame, key: bytes, *, text: str = "text") -> DataFrame:
    """``texts`` with pseudonyms in its text column, and a column ``pii`` of (start, end, kind).

    Null and empty texts stay as they are, with no spans; all other columns are kept, but one
    already named ``pii`` is replaced.  Rows are handled whole, one by one: repeated rows stay equal.
    """
    @F.arrow_udf("text string, pii array<struct<start:int,end:int,kind:string>>")
    def replaced(batch: pa.Array) -> pa.Array:
        found = [(None, []) if t is None else pseudonymize(t, key) for t in batch.to_pylist()]
        spans = [[{"start": a, "end": b, "kind": kind} for a, b, kind in s] for _, s in found]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in found], pa.string()), pa.array(spans, SPANS)], names=["text", "pii"])

    columns = [c for c in texts.columns if c != "pii"]
    done = texts.select(*columns, replaced(F.col(text)).alias("_replaced"))
    return done.select(*(F.col("_replaced.text").alias(c) if c == text else F.col(c) for c in columns), F.col("_replaced.pii").alias("pii"))


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values of which kinds were."""
    docs = tables.read(spark, source_dir, "documents").select("doc_id", "text")
    done = replace_private_data(docs, session_key(spark))
    return done.select("doc_id", "text", F.size("pii").alias("n_replaced"), F.array_join(F.array_sort(F.array_distinct("pii.kind")), ",").alias("kinds"))
