"""Replaces personal data in texts by keyed surrogates of the same type and format.

An entity is read as digits of a mixed-radix number: a letter is one of its
class (vowel or consonant of its script), a digit one of ten, an address octet
one with as many digits.  A keyed permutation without fixed points moves that
number within all numbers of this format.  So equal entities get equal
surrogates in every document, different ones never share one, nothing has to
be looked up or kept, and letter case, punctuation and card check digits stay as
they are.  Common names move within the names of their own gender and language;
others keep the ending that marks their gender.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import with_field

#: Letters that replace each other: vowels, frequent and rare consonants of Latin, Greek and Cyrillic script.
_CLASSES = ("aeiou", "bcdfghklmnprst", "jqvwxyz", "áéíóú", "àèìòù", "äöü", "âêîôû", "αεηιουω", "βγδζθκλμνξπρστφχψ", "аеиоуыэюя", "бвгдзклмнпрстфхцчшщ")
#: First and last letters of scripts without vowels or letter case: Hebrew, Arabic, Devanagari, Kana, Han and Hangul.
_SCRIPTS = ("את", "ؠي", "कह", "ぁん", "ァン", "一龥", "가힣")
_LETTER = {letter: (letters, k) for letters in _CLASSES for k, letter in enumerate(letters)}
for _first, _last in _SCRIPTS:
    _letters = "".join(map(chr, range(ord(_first), ord(_last) + 1)))
    _LETTER |= {letter: (_letters, k) for k, letter in enumerate(_letters)}

#: Common given names by language and gender, and family names; each is replaced by another of its line.
GIVEN = (
    "James John Robert Michael David Richard Joseph Thomas Daniel Matthew Anthony Steven Andrew Kevin Brian George Edward Peter",
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Nancy Emily Anna Laura Helen Emma Alice Julia",
    "Hans Klaus Jürgen Wolfgang Stefan Andreas Markus Tobias Lukas Felix Johannes Friedrich",
    "Ursula Monika Petra Sabine Katrin Heike Anja Claudia Birgit Greta Lena Johanna",
    "Jean Pierre Michel Philippe Jacques Antoine Nicolas Julien Luc François Étienne Olivier",
    "Marie Nathalie Isabelle Sylvie Camille Chloé Élodie Céline Margaux Aurélie Hélène Sophie",
    "José Juan Carlos Luis Javier Miguel Pedro Diego Fernando Alejandro Pablo Jorge",
    "María Carmen Lucía Isabel Elena Sofía Marta Paula Ana Raquel Beatriz Inés",
    "Иван Алексей Дмитрий Сергей Николай Михаил Павел Андрей",
    "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана",
    "Γιώργος Δημήτρης Νίκος Κώστας Γιάννης",
    "Μαρία Ελένη Κατερίνα Σοφία Άννα",
)
FAMILY = (
    "Smith Johnson Williams Brown Jones Miller Davis Wilson Anderson Taylor Moore Jackson Martin Lee Thompson White Harris Clark",
    "Müller Schmidt Schneider Fischer Weber Meyer Wagner Becker Schulz Hoffmann",
    "Dubois Moreau Laurent Lefebvre Leroy Roux Fournier Girard Bonnet Dupont",
    "García Rodríguez Martínez López González Pérez Sánchez Ramírez Torres Flores",
)
#: Han family names, as the first sign of a name.
HAN_FAMILY = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何高林罗"
_KNOWN = {name: (line.split(), k) for line in (*FAMILY, *GIVEN) for k, name in enumerate(line.split())}

_TITLES = (
    r"(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra|Mme)\.|(?:Miss|Herr|Frau|Señor|Señora|Monsieur|Madame|Господин|Госпожа|Κύριος|Κυρία"
    r"|[Mm]y name is|[Ii]ch heiße|[Jj]e m'appelle|[Mm]e llamo|[Мм]еня зовут)\b"
)
_NAME = r"(?:[一-龥]{2,3}|[^\W\d_a-zà-ÿа-яα-ω一-龥][^\W\d_]+)"
_MORE = rf"(?:[ -]{_NAME})"
_ANY_GIVEN = "|".join(name for line in GIVEN for name in line.split())
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9._%+-]*[A-Za-z0-9_%+-])?@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    "card": re.compile(r"(?<![\w.+-])\d{4}(?:[ -]?\d){8,14}\d(?![\w-])"),
    # With a country code any grouping is a number; without one, groups of 3, 3 and 4 digits, or these in one piece.
    "phone": re.compile(r"(?<![\w.-])(?:\+\d{1,3}(?:[ ./-]{0,2}\(?\d{1,5}\)?){2,6}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|[2-9]\d{9})(?![\w-])"),
    "social": re.compile(r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    "address": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"),
    "name": re.compile(rf"\b(?:{_TITLES})\s*({_NAME}{_MORE}*)"),
}
#: Names without a title before them; what stands before the first kind must be no letter.
UNTITLED = (re.compile(rf"((?:{_ANY_GIVEN}){_MORE}{{1,3}})"), re.compile(rf"([{HAN_FAMILY}][一-龥]{{1,2}}?)(?=先生|女士|小姐)"))


def check_digit(digits: list[int]) -> int:
    """The last digit that makes a card number sound, given those before it."""
    return -sum(sum(divmod(2 * d, 10)) if k % 2 == 0 else d for k, d in enumerate(reversed(digits))) % 10


def _sound(kind: str, value: str) -> bool:
    """Whether a match may be what its pattern looks for, by its number of digits and their check."""
    digits = [int(c) for c in value if c.isdigit()] if kind in ("card", "phone") else []
    if kind == "card":
        return len(digits) == 16 or 13 <= len(digits) <= 19 and check_digit(digits[:-1]) == digits[-1]
    return kind != "phone" or 8 <= len(digits) <= 15


class Permutation:
    """Keyed permutations of the numbers below any size, without fixed points."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()

    def _walk(self, value: int, size: int, tweak: bytes, rounds: range) -> int:
        """A Feistel network over the next even number of bits, repeated until the value is below ``size``."""
        half = ((size - 1).bit_length() + 1) // 2 or 1
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for r in rounds:
                fed = right if rounds.step > 0 else left
                word = b"%d:%d:%d:%b" % (r, size, fed, tweak)
                drawn = int.from_bytes(hashlib.shake_256(self.key + word).digest(half // 8 + 1)) & mask
                left, right = (right, left ^ drawn) if rounds.step > 0 else (right ^ drawn, left)
            value = left << half | right
            if value < size:
                return value

    def __call__(self, value: int, size: int, kind: str) -> int:
        if size == 1:
            return value
        there = self._walk(value, size, kind.encode(), range(8))
        return self._walk((there + 1) % size, size, kind.encode(), range(7, -1, -1))


class Replacer:
    """Finds entities in a text and gives their surrogates."""

    def __init__(self, key: bytes):
        self.permute = Permutation(key)

    def _moved(self, kind: str, values: list[int], sizes: list[int]) -> list[int]:
        number = 0
        for value, size in zip(values, sizes):
            number = number * size + value
        number, out = self.permute(number, prod(sizes), kind), []
        for size in reversed(sizes):
            number, value = divmod(number, size)
            out.append(value)
        return out[::-1]

    def _spelled(self, kind: str, text: str, fixed: int = 0) -> str:
        """Letters and digits moved within their classes, all but the last ``fixed`` characters."""
        slots = []
        for at, char in enumerate(text[: len(text) - fixed]):
            if char.isascii() and char.isdigit():
                slots.append((at, "0123456789", int(char)))
            elif char.lower() in _LETTER:
                slots.append((at, *_LETTER[char.lower()]))
        out = list(text)
        for (at, letters, _), k in zip(slots, self._moved(kind, [s[2] for s in slots], [len(s[1]) for s in slots])):
            out[at] = letters[k].upper() if text[at].isupper() else letters[k]
        return "".join(out)

    def _renamed(self, word: str) -> str:
        """Another name of the same line, or for an unlisted one another spelling that no line has."""
        if word in _KNOWN:
            names, k = _KNOWN[word]
            return names[self._moved(names[0], [k], [len(names)])[0]]
        new = word
        while True:
            new = self._spelled("name", new, int(new[-1].lower() in "aeiouаяыαη" or len(new) > 3 and new[-1] < "א"))
            if new not in _KNOWN:
                return new

    def surrogate(self, kind: str, value: str) -> str:
        if kind == "email":
            return self._spelled(kind, value, len(value) - value.rindex("."))
        if kind == "name":
            return re.sub(r"[^\W\d_]+", lambda word: self._renamed(word[0]), value)
        if kind == "address":
            ranges = {1: (0, 10), 2: (10, 90), 3: (100, 156)}
            parts = [(int(x), *ranges[len(x)]) for x in value.split(".")]
            moved = self._moved(kind, [x - low for x, low, _ in parts], [size for *_, size in parts])
            return ".".join(str(low + k) for (_, low, _), k in zip(parts, moved))
        digits = [int(c) for c in value if c.isdigit()]
        country = (len(digits) - 10 if len(digits) > 10 else 2 * value.startswith("+")) if kind == "phone" else 0
        own = digits[country:]
        if kind == "card":
            moved = self._moved(kind, own[:-1], [10] * (len(own) - 1))
            moved.append((own[-1] - check_digit(own[:-1]) + check_digit(moved)) % 10)
        else:
            low = [int(k == 0 and d > 0) for k, d in enumerate(own)]
            sizes = [(9 if d else 1) if k == 0 else 10 for k, d in enumerate(own)]
            moved = [x + a for x, a in zip(self._moved(kind, [d - a for d, a in zip(own, low)], sizes), low)]
        new = iter([*digits[:country], *moved])
        return re.sub(r"\d", lambda _: str(next(new)), value)

    def entities(self, text: str) -> list[tuple[int, int, str]]:
        """(start, end, kind), in order and without overlaps; the kind listed first wins."""
        found, names = [], set()
        for kind, pattern in [*PATTERNS.items(), *(("name", p) for p in UNTITLED)]:
            if kind == "email" and "@" not in text:
                continue
            for match in pattern.finditer(text):
                start, end = match.span(match.lastindex if kind == "name" else 0)
                if not _sound(kind, match[0]) or pattern is UNTITLED[0] and text[start - 1 : start].isalnum():
                    continue
                found.append((start, end, kind))
                if kind == "name":
                    names.update(re.findall(r"[^\W\d_]{3,}", text[start:end]))
        if names:  # later mentions without a title
            found += [(*m.span(), "name") for m in re.finditer(r"[^\W\d_]+", text) if m[0] in names]
        order, kept, taken = {kind: k for k, kind in enumerate(PATTERNS)}, [], 0
        for start, end, kind in sorted(found, key=lambda x: (x[0], order[x[2]], -x[1])):
            if start >= taken:
                kept.append((start, end, kind))
                taken = end
        return kept

    def __call__(self, text: str) -> tuple[str, int]:
        parts, at, changed = [], 0, 0
        for start, end, kind in self.entities(text):
            new = self.surrogate(kind, text[start:end])
            changed += new != text[start:end]
            parts += [text[at:start], new]
            at = end
        return "".join([*parts, text[at:]]), changed


def replace_personal_data(docs: DataFrame, key: bytes, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with every entity in ``text_col`` replaced, and the number of replacements.

    Null texts stay null with 0 replacements; texts without personal data stay
    as they are, and equal rows get equal results.  A column that already has the name ``count_col`` is replaced.
    """
    kept = docs.drop(count_col)
    at = kept.columns.index(text_col)

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replacer = Replacer(key)
        for batch in batches:
            texts, counts = [], []
            for text in batch.column(at).to_pylist():
                new, n = (None, 0) if text is None else replacer(text)
                texts.append(new)
                counts.append(n)
            columns = batch.columns
            columns[at] = pa.array(texts, batch.column(at).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], [*batch.schema.names, count_col])

    return kept.mapInArrow(replaced, with_field(kept.schema, count_col, "long"))


def collisions(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """(kind, surrogate, originals): surrogates that stand for several originals; none are expected."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replacer = Replacer(key)
        for batch in batches:
            rows = [(kind, text[a:b], replacer.surrogate(kind, text[a:b])) for text in batch.column(0).to_pylist() if text for a, b, kind in replacer.entities(text)]
            yield pa.RecordBatch.from_pydict({name: pa.array([r[k] for r in rows], pa.string()) for k, name in enumerate(("kind", "original", "surrogate"))})

    found = docs.select(text_col).mapInArrow(pairs, "kind string, original string, surrogate string")
    return found.groupBy("kind", "surrogate").agg(F.countDistinct("original").alias("originals")).where("originals > 1")
