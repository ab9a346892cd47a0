"""Replacement of personal data by keyed surrogates of the same kind and format.

Every value is permuted within the set of all values of its format: letters stay vowels or
consonants of their script and case, digits stay digits, card numbers keep a valid check digit, first names stay names of the same gender and script.  A keyed permutation needs
no table of what was replaced: one value has the same surrogate in all texts, two values never
share one, and no value is its own surrogate.
"""

from __future__ import annotations

import hashlib
import math
import re
import secrets
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.workers import free_memory
from carelens.session import ship_package
from carelens.sources.tables import read_table

# Characters that may stand for each other.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "çñß",
           "аеиоуыэюяё", "бвгджзйклмнпрстфхцчшщ")
# First names by gender and script, and titles that announce a name.
FIRST_NAMES = (
    ("James", "Robert", "Michael", "William", "David", "Richard", "Joseph", "Thomas", "Charles", "Daniel", "Matthew",
     "Andrew", "Peter", "Stefan", "Wolfgang", "Jürgen", "François", "Philippe", "Carlos", "Javier"),
    ("Mary", "Patricia", "Jennifer", "Linda", "Elizabeth", "Barbara", "Susan", "Jessica", "Sarah", "Karen", "Margaret",
     "Katharina", "Sabine", "Ursula", "Françoise", "Nathalie", "Isabelle", "Carmen", "Lucía", "Gabriela"),
    ("Александр", "Дмитрий", "Сергей", "Андрей", "Алексей", "Иван", "Михаил", "Николай"),
    ("Анна", "Мария", "Елена", "Ольга", "Наталья", "Екатерина", "Татьяна", "Ирина"))
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Господин", "Госпожа")
# What people do, and how they are addressed: two or more capitalised words beside these are a name.
DEEDS = ("said wrote called met asked told replied answered phoned emailed thanked married visited signed lives works "
         "sagte schrieb traf fragte antwortete besuchte wohnt arbeitet dijo escribió llamó preguntó vive trabaja "
         "écrit répondu rencontré habite travaille сказал сказала написал написала ответил ответила живёт работает").split()
GREETINGS = ("Dear Hello Hi Regards Sincerely Liebe Lieber Hallo Grüße Estimado Estimada Hola Saludos Cher Chère Bonjour "
             "Cordialement Уважаемый Уважаемая Дорогой Дорогая Здравствуйте").split()
INTRODUCTIONS = ("name is", "name:", "named", "Name ist", "nom est", "nombre es", "зовут")
# Capitalised words that end the names of things and bodies.
THINGS = set("license licence university college school hospital street road avenue city county state states company group bank "
             "inc ltd llc gmbh corporation foundation institute department office court act times post news".split())
# Capitalised words that can stand beside a name but are no part of one.
NO_NAMES = set("a an and as at but by for from he her his i if in is it no not of on or our she so that the their then they this to was we when "
               "with you when while after before yesterday today later then also here there now der die das und ist im el la los las y en le les et il elle und в и на он она не но что это".split())
SURNAME_ENDINGS = ("ская", "ский", "ова", "ева", "ина", "ов", "ев", "ин")

_CLASS_OF = {c: known for known in CLASSES for c in known}
_NAME_GROUP = {name: group for group in FIRST_NAMES for name in group}
_LOCAL = re.compile(r"[\w.+%-]+$")
_DOMAIN = re.compile(r"[\w-]{1,63}(?:\.[\w-]{1,63})*\.[^\W\d_]{2,24}")
_NUMERIC = re.compile(r"[+(\d][\d().+ -]{5,}+")
_NUMBERS = re.compile(r"""
    (?P<address>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d))
  | (?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)
      |(?<![\w(])\(\d{3}\)[ ]?\d{3}[ .-]\d{4}(?!\w)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])
      |(?<![\w.+-])0[1-9]\d{0,3}[ -]\d{5,8}(?![\w-])|(?<![\w.+-])0\d0[ ]\d{5,8}(?![\w-]))
  | (?P<identity>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
  | (?P<card>(?<![\w-])(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?![\w-]))""", re.X)
_ACCOUNT = re.compile(r"[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w)")
_KEYS = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)|(?:sk|pk)[-_][\w-]{16,}|gh[pousr]_\w{20,}")
_VALUE = re.compile(r"[=:]\s{0,9}['\"]?([^\s'\"]{6,})")
_SECRET_NAME = re.compile(r"(?:api[ _-]?key|access[ _-]?key|token|secret|password|passwd|pwd)['\"]?\s{0,9}$", re.I)
_CAPITAL = re.compile(r"[A-ZÀ-ÞА-Я][^\W\d_]+")
_PERSON = r"[A-ZÀ-ÞА-Я][^\W\d_]+(?:[ -][A-ZÀ-ÞА-Я](?:[^\W\d_]+|\.)){1,3}"
_PEOPLE = re.compile(rf"(?<![^\W_]){_PERSON}(?:(?:,|,? (?:and|und|et|y|и)) {_PERSON})*")
_DEED_AFTER = re.compile(rf",? (?:(?:has|have|had|a|ont|ha|han|hat|haben) )?(?:{'|'.join(DEEDS)})\b")
_CUE_BEFORE = re.compile(rf"\b(?:(?:{'|'.join(DEEDS)})(?: (?:to|with|for|by|an|mit|bei|für|à|avec|pour|con|para|с|для|a))?|"
                         rf"(?:{'|'.join(GREETINGS)}),?|{'|'.join(INTRODUCTIONS)})\s$")
_SURNAMES = re.compile(r"\.?[ ]((?:[A-ZÀ-ÞА-Я][^\W\d_]+(?:-[A-ZÀ-ÞА-Я][^\W\d_]+)?)(?:[ ][A-ZÀ-ÞА-Я][^\W\d_]+)?)")


def _permute(x: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of range(size), or its inverse: a Feistel network, repeated until the
    result lies in range."""
    half = math.isqrt(size - 1) + 1
    width = (half.bit_length() + 7) // 8 + 8
    while True:
        a, b = divmod(x, half)
        for turn in reversed(range(6)) if back else range(6):
            known = a if back else b
            mixed = hashlib.shake_128(key + bytes([turn]) + known.to_bytes(width, "big")).digest(width)
            mixed = int.from_bytes(mixed, "big")
            a, b = ((b - mixed) % half, a) if back else (b, (a + mixed) % half)
        x = a * half + b
        if x < size:
            return x


def exchange(x: int, size: int, key: bytes) -> int:
    """Another member of range(size); different ones for different ``x``, never ``x`` itself."""
    return _permute((_permute(x, size, key) + 1) % size, size, key, back=True) if size > 1 else x


# Longer values are permuted piece by piece, as the numbers that stand for them would grow too large.
LONGEST_PIECE = 1000


def same_format(text: str, key: bytes) -> str:
    """Replace letters and digits of ``text`` by others of their class; the rest stays."""
    if len(text) > LONGEST_PIECE:
        return "".join(same_format(text[i:i + LONGEST_PIECE], key + b"%d" % i) for i in range(0, len(text), LONGEST_PIECE))
    classes = [_CLASS_OF.get(c.lower()) for c in text]
    value = size = 0
    size = 1
    for c, known in zip(text, classes):
        if known:
            value, size = value * len(known) + known.index(c.lower()), size * len(known)
    value = exchange(value, size, key + repr([len(known) for known in classes if known]).encode())
    out = list(text)
    for i in reversed(range(len(text))):
        if classes[i]:
            value, digit = divmod(value, len(classes[i]))
            out[i] = classes[i][digit].upper() if text[i].isupper() else classes[i][digit]
    return "".join(out)


def _check_digit(digits: str) -> int:
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _card(text: str, key: bytes) -> str:
    last = max(i for i, c in enumerate(text) if c.isdigit())
    body = same_format(text[:last], key)
    return body + str(_check_digit(re.sub(r"\D", "", body))) + text[last + 1:]


def _is_card(text: str) -> bool:
    """Whether the check digit fits, and the number is not that of a book."""
    digits = re.sub(r"\D", "", text)
    return int(digits[-1]) == _check_digit(digits[:-1]) and not (len(digits) == 13 and digits[:3] in ("978", "979"))


def _address(text: str, key: bytes) -> str:
    parts = [int(p) for p in text.split(".")]
    value = exchange(int.from_bytes(bytes(parts), "big"), 2**32, key)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _name(text: str, key: bytes) -> str:
    usual = text.capitalize() if text.isupper() else text
    group = _NAME_GROUP.get(usual)
    if group:
        name = group[exchange(group.index(usual), len(group), key + group[0].encode())]
        return name if usual == text else name.upper()
    ending = next((e for e in SURNAME_ENDINGS if text.endswith(e) and len(text) > len(e) + 1), "")
    return same_format(text[:len(text) - len(ending)], key) + ending


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of one detected value."""
    key = key + kind.encode()
    if kind == "name":
        return re.sub(r"[^\W\d_]+", lambda m: _name(m[0], key), value)
    if kind == "email":
        local, _, domain = value.rpartition("@")
        site, _, top = domain.rpartition(".")
        return f"{same_format(local, key)}@{same_format(site, key + b'@')}.{top}"
    if kind == "phone" and value[0] == "+":
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d", value)[0]
        return country + same_format(value[len(country):], key)
    if kind == "key":
        prefix = re.match(r"AKIA|ASIA|(?:sk|pk)[-_]|gh\w_|", value)[0]
        return prefix + same_format(value[len(prefix):], key)
    return {"card": _card, "address": _address}.get(kind, same_format)(value, key)


def _people(text: str) -> Iterator[tuple[int, int, str]]:
    """Full names, told by their shape and by a deed, greeting or introduction beside them.

    In a list of names a cue beside one holds for all.
    """
    for group in _PEOPLE.finditer(text):
        if not (group[0].split(" ", 1)[0] in GREETINGS or _DEED_AFTER.match(text, group.end())
                or _CUE_BEFORE.search(text[max(0, group.start() - 30):group.start()])):
            continue
        for person in re.finditer(_PERSON, group[0]):
            words = [w for w in _CAPITAL.finditer(person[0]) if w[0] not in TITLES and w[0] not in GREETINGS]
            while words and words[0][0].lower() in NO_NAMES:
                del words[0]
            known = {w[0].lower() for w in words}
            if len(known) > 1 and not known & (NO_NAMES | THINGS):
                start = group.start() + person.start()
                yield start + words[0].start(), start + words[-1].end(), "name"


def find_personal_data(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every value found, in order and without overlaps."""
    found = []
    at = text.find("@")
    while at >= 0:
        local, domain = _LOCAL.search(text[max(0, at - 64):at]), _DOMAIN.match(text, at + 1)
        if local and domain:
            found.append((at - len(local[0].lstrip(".-%")), domain.end(), "email"))
        at = text.find("@", at + 1)
    for run in _NUMERIC.finditer(text):
        for m in _NUMBERS.finditer(text, run.start(), run.end() + 1):
            if m.lastgroup == "address" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if m.lastgroup != "card" or _is_card(m[0]):
                found.append((*m.span(), m.lastgroup))
    for kind, pattern in (("account", _ACCOUNT), ("key", _KEYS)):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if not text[m.start() - 1:m.start()].isalnum()]
    for m in _VALUE.finditer(text) if "=" in text or ":" in text else ():
        if _SECRET_NAME.search(text[max(0, m.start() - 30):m.start()]):
            found.append((*m.span(1), "secret"))
    names = list(_people(text))
    for m in _CAPITAL.finditer(text):
        first = m[0] in _NAME_GROUP
        if (first or m[0] in TITLES) and (after := _SURNAMES.match(text, m.end())):
            names.append((m.start() if first else after.start(1), after.end(1), "name"))
    if names:
        # Whoever is named in full once is also meant where only a part of the name stands.
        parts = {part.lower() for start, end, _ in names for part in _CAPITAL.findall(text[start:end]) if part not in TITLES} - NO_NAMES
        found += names
        found += [(*m.span(), "name") for m in _CAPITAL.finditer(text) if m[0].lower() in parts and not text[m.start() - 1:m.start()].isalnum()]
    kept, end = [], 0
    for span in sorted(found, key=lambda s: (s[0], -s[1])):
        if span[0] >= end and span[1] > span[0]:
            kept.append(span)
            end = span[1]
    return kept


def replace_personal_data(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with all values replaced, and the kinds of what was replaced."""
    parts, at, found = [], 0, find_personal_data(text)
    for start, end, kind in found:
        parts += [text[at:start], surrogate(kind, text[start:end], key)]
        at = end
    return "".join(parts) + text[at:], [kind for _, _, kind in found]


def with_surrogates(text: Column, key: str | None, spark: SparkSession) -> Column:
    """A struct of the ``text`` with surrogates and the ``kinds`` replaced; null stays null.

    Whoever holds ``key`` can undo the replacement.  Without one a random key is drawn, used for this
    column alone and forgotten.
    """
    ship_package(spark)
    secret = key.encode() if key else secrets.token_bytes(32)

    @F.pandas_udf("text string, kinds array<string>")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([(None, []) if t is None else replace_personal_data(t, secret) for t in texts],
                               columns=["text", "kinds"])
        free_memory()

    return replaced(text)


def pseudonymize(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Replace personal data in all texts of ``docs`` (doc_id, text; other columns are ignored).

    Finds e-mail and network addresses, telephone, card, account and identity numbers, access
    keys, passwords, names after a title or known first name or beside words that tell of people, and
    parts of these names anywhere else in the same text.  Returns one row per input
    row: doc_id, text, n_replaced and the kinds replaced in order.  Texts without such data
    come back unchanged, null texts as null.  Whoever holds ``key`` can undo the replacement, and only
    the same key gives the same surrogates again; without one a random key is used and forgotten.
    """
    done = docs.select("doc_id", with_surrogates(F.col("text"), key, docs.sparkSession).alias("done"))
    return done.select("doc_id", "done.text", F.size("done.kinds").alias("n_replaced"), "done.kinds")


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return pseudonymize(read_table(spark, data_dir, "documents"), key)
