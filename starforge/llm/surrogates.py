"""Personal data replaced by keyed surrogates of the same kind and form.

A surrogate comes from a keyed permutation of all values of the same form: a
phone number becomes a phone number with the same punctuation, a woman's name
a woman's name in the same script. One entity so has one surrogate in every
document, two entities never share one, and none keeps its own value, without a
table of entities that would grow with the corpus.

A person is known by a title or a common given name before the surname. Other
documents may name the same person by surname alone, so the names found are
looked up in all documents, except for words that occur in lower case more than a
quarter of the time.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterable
from functools import cache, lru_cache
from math import isqrt
from unicodedata import category

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.storage import stored, unused
from starforge.llm.words import slices, split_words

KINDS = ("email", "card", "ip", "phone", "ssn", "name")

EMAIL = re.compile(r"[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
NUMBER = re.compile(
    rf"(?<![\w.])(?:(?P<ip>{OCTET}(?:\.{OCTET}){{3}})(?!\.?\d)"
    r"|(?P<card>\d{4}([ -]?)\d{4}\3\d{4}\3\d{4}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})"
    r"|(?P<ssn>\d{3}-\d{2}-\d{4})"
    r"|(?P<phone>\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,5}|\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}))(?!\w)")
TITLE = ("Mr|Herrn?|Monsieur|Señor|Sr|Don|Signor|Господин|Κύριος|Mrs|Ms|Miss|Frau|Madame|Mme|Mademoiselle|Mlle|Señora|Señorita|Sra|Srta|"
         "Doña|Signora|Госпожа|Κυρία|Dr|Prof|Professor|Docteur|Doctor|Доктор")
# Given names whose surrogate is a given name of the same gender and script.
GIVEN = tuple(tuple(names.split()) for names in (
    "James John Robert Michael David Thomas Daniel Paul Peter Martin Hans Karl Pierre Jean Louis Carlos Juan Miguel Pedro Marco",
    "Mary Anna Linda Susan Sarah Emma Laura Julia Maria Clara Greta Helga Claire Marie Sophie Carmen Lucia Elena Rosa Paula",
    "Иван Пётр Сергей Алексей Дмитрий Николай Павел Андрей", "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана",
    "William Richard Joseph Charles Christopher Matthew Anthony Steven Andrew Kenneth Joshua Kevin Brian George Edward Ronald Timothy Jason "
    "Jeffrey Ryan Jacob Nicholas Eric Jonathan Stephen Benjamin Samuel Alexander Patrick Wolfgang Klaus Jürgen Dieter Stefan "
    "Andreas Markus Heinz Uwe Philippe Michel François Jacques Nicolas Antoine José Antonio Francisco Manuel Javier Luis Fernando Diego",
    "Patricia Jennifer Elizabeth Barbara Jessica Karen Lisa Nancy Betty Margaret Sandra Ashley Kimberly Emily Donna Michelle Carol Amanda "
    "Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Ursula Monika Petra Sabine Renate Katharina Christine Isabelle "
    "Nathalie Catherine Françoise Monique Camille Isabel Ana Pilar Teresa Lucía Marta Cristina Dolores Alice Olivia Sophia Hannah Charlotte"))
WORD = r"[^\W\d_a-zа-яα-ω][^\W\d_]+"
NAME = re.compile(rf"\b(?:(?:{TITLE})\.? (?P<titled>{WORD}(?:[ -]{WORD}){{0,2}})"
                  rf"|(?P<full>(?:{'|'.join(n for names in GIVEN for n in names)}) {WORD}(?:-{WORD})?)\b)")
# For a lookup of words: case stays, every other ASCII character than letters and digits ends a word.
CASED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
QUOTES = "«»„“”‘’‚‹›…–—¿¡"
# Letters that stand in for each other: vowels and consonants of each script.
LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "àèìòù", "âêîôû", "äöü", "аеиоуыэюя", "бвгджзклмнпрстфхцчш", "αεηιουω", "βγδζθκλμνξπρστφχψ")
CLASSES = {c: letters for group in LETTERS for letters in (group, group.upper()) for c in letters}
DIGITS = "0123456789"
GIVEN_WORDS = frozenset(n for names in GIVEN for n in names)
# Addresses, whose parts say nothing about how a word is written elsewhere.
ADDRESS = r"\S*@\S+|\S+://\S+|www\.\S+"


@cache
def _class(c: str) -> str:
    """The characters that may stand in for ``c``: its own class, or letters of its kind near it in its script."""
    if c in CLASSES or not c.isalpha():
        return CLASSES.get(c, c)
    first, kind = ord(c) & ~127, category(c)
    return "".join(x for x in map(chr, range(first, first + 128)) if category(x) == kind and x.isalpha() and x not in CLASSES)


class Surrogates:
    """Surrogates under one secret key."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()
        self.spelled = lru_cache(100_000)(self.spelled)

    def _turn(self, value: int, half: int, kind: str, rounds) -> int:
        left, right = divmod(value, half)
        for k in rounds:
            if k >= 0:
                left, right = right, (left + self._noise(k, right, kind)) % half
            else:
                left, right = (right - self._noise(~k, left, kind)) % half, left
        return left * half + right

    def _noise(self, k: int, value: int, kind: str) -> int:
        return int.from_bytes(hashlib.blake2b(f"{k}:{kind}:{value}".encode(), key=self.key, digest_size=16).digest())

    def permuted(self, value: int, size: int, kind: str) -> int:
        """A keyed permutation of ``range(size)`` that moves every number (if there are two)."""
        half, rounds = isqrt(size - 1) + 1, 8

        def walk(x: int, order) -> int:
            x = self._turn(x, half, kind, order)
            while x >= size:
                x = self._turn(x, half, kind, order)
            return x

        # One step along a cycle through all numbers, in an order that the key hides.
        hidden = walk(value, range(rounds))
        return walk((hidden + 1) % size, range(-rounds, 0))

    def spelled(self, text: str, kind: str, keep: int = 0) -> str:
        """Another text of the same form: each letter or digit stays in its class; ``keep`` last ones stay."""
        letters = [DIGITS if c in DIGITS else _class(c) for c in text]
        letters[len(text) - keep:] = text[len(text) - keep:]
        size = value = 0
        for c, own in zip(text, letters):
            size, value = max(size, 1) * len(own), value * len(own) + own.index(c)
        value, out = self.permuted(value, size, kind + ":" + "".join(x[0] for x in letters)) if size > 1 else value, []
        for own in reversed(letters):
            value, at = divmod(value, len(own))
            out.append(own[at])
        return "".join(reversed(out))

    def digits(self, text: str, kind: str, first: int = 0, last: int | None = None) -> str:
        """The text with its digits from ``first`` to ``last`` replaced, however they are grouped."""
        own = "".join(c for c in text if c in DIGITS)
        last = len(own) if last is None else last
        new = iter(own[:first] + self.spelled(own[first:last], kind) + own[last:])
        return "".join(next(new) if c in DIGITS else c for c in text)

    def email(self, text: str) -> str:
        name, _, domain = text.lower().partition("@")
        site, _, top = domain.rpartition(".")
        return f"{self.spelled(name, 'email')}@{self.spelled(site, 'site')}.{top}"

    def card(self, text: str) -> str:
        """Keeps the network's digit and whether the check digit is right."""
        new = self.digits(text, "card", 1, sum(c in DIGITS for c in text) - 1)
        shift = _luhn(text) - _luhn(new)
        return new[:-1] + str((int(new[-1]) + shift) % 10)

    def ip(self, text: str) -> str:
        """A private address stays private, a public one public."""
        parts = [int(x) for x in text.split(".")]
        keep = 1 if parts[0] in (10, 127) else 2 if parts[:2] == [192, 168] else 0
        value, size = int.from_bytes(bytes(parts[keep:])), 256 ** (4 - keep)
        own = ".".join(map(str, parts[:keep]))
        while True:
            value = self.permuted(value, size, "ip:" + own)
            new = parts[:keep] + list(value.to_bytes(4 - keep))
            if keep or parts[0] in (0, *range(224, 256)) or not (new[0] in (0, 10, 127, *range(224, 256)) or new[:2] == [192, 168]):
                return ".".join(map(str, new))

    def phone(self, text: str) -> str:
        """The country code stays."""
        code = re.match(r"\+(1(?=\D)|\d{1,3})", text)
        return self.digits(text, "phone", len(code[1]) if code else 0)

    def ssn(self, text: str) -> str:
        return self.digits(text, "ssn")

    def name(self, text: str) -> str:
        """One word of a name; a given name keeps its gender, an ending that tells it stays."""
        for k, names in enumerate(GIVEN):
            if text in names:
                return names[self.permuted(names.index(text), len(names), f"given:{k}")]
        # No other word may turn into a given name, which is the surrogate of another one.
        new = self.spelled(text, "name", keep=_ending(text))
        while new in GIVEN_WORDS:
            new = self.spelled(new, "name", keep=_ending(text))
        return new


def _ending(text: str) -> int:
    """The letters kept at a name's end: one in scripts whose endings tell a gender."""
    return int(text[-1] in CLASSES)


def _luhn(text: str) -> int:
    """The sum that a card number's check digit has to complete, modulo 10."""
    digits = [int(c) for c in text if c in DIGITS][::-1]
    return -sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10


def _people(text: str) -> list[list[str]]:
    """The words of each name with a title or a common given name."""
    return [re.split("[ -]", m["titled"] or m["full"]) for m in NAME.finditer(text)]


def replace_entities(text: str, surrogates: Surrogates, known: Iterable[str] = ()) -> tuple[str, dict[str, int]]:
    """The text with surrogates, and how many entities of each kind it had.

    ``known`` has words that are names in other documents.
    """
    found = dict.fromkeys(KINDS, 0)

    def swap(kind: str) -> Callable[[re.Match], str]:
        def run(m: re.Match) -> str:
            own = kind or m.lastgroup
            found[own] += 1
            return getattr(surrogates, own)(m[0])
        return run

    if any(c in text for c in DIGITS):
        text = NUMBER.sub(swap(""), text)
    if "@" in text:
        text = EMAIL.sub(swap("email"), text)
    named = _people(text)
    people = {word: surrogates.name(word) for name in named for word in name}
    found["name"] = len(named)
    if others := [word for word in known if word not in people]:
        word = rf"\b(?:{'|'.join(map(re.escape, others))})\b"
        found["name"] += len(re.findall(rf"{word}(?:[ -]{word})*", text))
        people |= {word: surrogates.name(word) for word in others}
    if people:  # also where a later sentence leaves the title out
        text = re.sub(r"\b(?:" + "|".join(map(re.escape, people)) + r")\b", lambda m: people[m[0]], text)
    return text, found


def _any_case(words: pa.Array) -> np.ndarray:
    """A hash of each word that capitals don't change."""
    lower = pc.utf8_lower(words).to_numpy(zero_copy_only=False)
    return pd.util.hash_array(lower, categorize=False).view(np.int64) if len(lower) else np.zeros(0, np.int64)


def _names(batches):
    """Words of the names found in each run of texts."""
    for batch in slices(batches):
        names = pa.array({w for t in batch["text"].to_pylist() for name in _people(t) for w in name}, pa.string())
        yield pa.record_batch([names, pa.array(_any_case(names))], ["name", "word"])


def _cased(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, the number of each word in order, and where each text starts."""
    words, starts = split_words(texts, CASED)
    coded = words.dictionary_encode()
    return pc.utf8_trim(coded.dictionary, QUOTES).cast(pa.string()), coded.indices.to_numpy(), starts


def _cases(batches):
    """How often each word occurs in lower case and with a capital, outside addresses."""
    for batch in slices(batches):
        words, at, _ = _cased(pc.replace_substring_regex(batch["text"], ADDRESS, " "))
        first, n = pc.utf8_slice_codeunits(words, 0, 1), np.bincount(at, minlength=len(words))
        seen = pd.DataFrame({"word": _any_case(words), "lower": n * pc.utf8_is_lower(first).to_numpy(zero_copy_only=False),
                             "upper": n * pc.utf8_is_upper(first).to_numpy(zero_copy_only=False)})
        seen = seen.groupby("word", sort=False, as_index=False).sum()
        yield pa.record_batch([pa.array(seen[c].to_numpy(np.int64)) for c in seen], list(seen))


def _capitalised(batches):
    """Each text's words that don't begin with a small letter."""
    for batch in slices(batches):
        words, at, starts = _cased(batch["text"])
        first = pc.utf8_slice_codeunits(words, 0, 1)
        capital = pc.and_(pc.utf8_is_alpha(first), pc.invert(pc.utf8_is_lower(first))).to_numpy(zero_copy_only=False)
        doc = np.repeat(np.arange(batch.num_rows), np.diff(starts))[capital[at]]
        pairs = np.unique(doc * len(words) + at[capital[at]])
        doc, word = np.divmod(pairs, max(1, len(words)))
        yield pa.record_batch([batch["print"].take(pa.array(doc)), words.take(pa.array(word))], ["print", "name"])


def known_names(docs: DataFrame) -> DataFrame:
    """For each text, by its hash ``print``, the words in it that are ``known`` as names in any document."""
    texts = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("print"), "text")
    names = stored(texts.select("text").mapInArrow(_names, "name string, word bigint").distinct(), "names")
    cases = texts.select("text").mapInArrow(_cases, "word bigint, lower bigint, upper bigint")
    common = cases.groupBy("word").agg(F.sum("lower").alias("lower"), F.sum("upper").alias("upper")).where("3 * lower > upper")
    names = stored(names.join(common, "word", "left_anti").drop("word"), "surnames")
    found = texts.mapInArrow(_capitalised, "print bigint, name string").join(names, "name")
    return stored(found.groupBy("print").agg(F.collect_set("name").alias("known")), "known-names")


def with_surrogates(docs: DataFrame, key: str, counts: str = "entities") -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of entities by kind.

    Finds e-mail and IPv4 addresses, card, phone and social security numbers,
    and names after a title or with a common given name, these also where other
    documents have the surname alone. The same ``key`` gives the same surrogates in
    every run; without it they can't be undone. All rows and columns stay, the
    struct column ``counts`` is added; a null text stays null and has none.
    """
    names, own_print, own_known = docs.columns, unused(docs, "_print"), unused(docs, "_known")

    def run(batches):
        surrogates = Surrogates(key)
        for batch in slices(batches):
            done = [(None, dict.fromkeys(KINDS, 0)) if t is None else replace_entities(t, surrogates, sorted(k or ()))
                    for t, k in zip(batch["text"].to_pylist(), batch[own_known].to_pylist())]
            columns = [pa.array([t for t, _ in done], pa.string()) if c == "text" else batch[c] for c in names]
            yield pa.record_batch([*columns, pa.array([n for _, n in done], pa.struct([(k, pa.int64()) for k in KINDS]))],
                                  [*names, counts])

    schema = T.StructType([*docs.schema.fields, T.StructField(counts, T.StructType([T.StructField(k, T.LongType()) for k in KINDS]))])
    known = known_names(docs).withColumnsRenamed({"print": own_print, "known": own_known})
    known = docs.join(known, F.xxhash64("text") == F.col(own_print), "left")
    return known.select(*names, own_known).mapInArrow(run, schema)


def documents_with_surrogates(spark, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents without personal data; a new secret key unless one is given."""
    from starforge.sources.tables import read_table

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_surrogates(docs, key or secrets.token_hex(32)).select("doc_id", "text", "entities.*")
