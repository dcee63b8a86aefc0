"""Replacement of personal data by surrogates that keep its type and form.

Every detected entity gets a replacement drawn with a secret key: the same
entity gets the same one in every document, so references still agree, and a
name keeps its gender and script, a number its grouping, a card its check
digit. First names and surnames are entities of their own, found after a title
and then wherever the document repeats them; letter case and the grouping of a
number make no difference. Drawn surrogates are compared across the whole corpus, and one that
another entity has, or that is itself an entity of the corpus, is drawn again.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator
from itertools import count
from unicodedata import category
from unicodedata import name as character_name

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import map_texts, read_table, stored

#: First names by script and gender; surrogates come from the same list.
FIRST_NAMES = {
    ("latin", "f"): (
        "Agnes Alma Anita Astrid Berta Carmen Clara Diana Dora Edith Elena Emma Eva Flora Greta Hanna Hilda Ida Irma Jana "
        "Julia Karla Laura Linda Lucia Marta Mona Nora Olga Paula Petra Rita Rosa Sara Silvia Sonja Tina Ursula Vera Wanda"
    ).split(),
    ("latin", "m"): (
        "Adam Albert Anton Arno Bruno Carlo Daniel David Edgar Emil Erik Felix Frank Georg Gustav Hugo Igor Ivan Jakob John "
        "Jonas Karl Konrad Leon Lukas Marco Martin Max Nils Oskar Otto Paul Peter Rolf Samuel Simon Stefan Tomas Viktor Walter"
    ).split(),
    ("cyrillic", "f"): "Анна Вера Галина Дарья Елена Зоя Инна Лидия Мария Нина Ольга Раиса София Тамара Юлия".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел Роман Степан Юрий".split(),
}
#: Beginnings and ends of made-up surnames.
SURNAMES = {
    "latin": ("Al Bar Cor Dal Fen Gar Hol Kel Lor Mar Nor Per Ros Sten Tor Val Wen".split(), "ander beck dorf er field gren ino land mann ner quist ridge son stein ton vik wood".split()),
    "cyrillic": ("Бар Вол Гор Дан Зим Кор Лад Мар Нов Пет Род Сав Тар Фед Яр".split(), "аков анов еев енко инов ский ченко".split()),
}
#: Titles that come before a name, with the gender they tell.
TITLES = {
    "f": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "Г-жа", "Госпожа"),
    "m": ("Mr", "Herr", "M", "Monsieur", "Señor", "Sr", "Г-н", "Господин"),
    "": ("Dr", "Prof", "Professor", "Д-р", "Доктор", "Профессор"),
}

#: Titles that are also an ordinary word or size. They count with a full stop or before a known first name,
#: the second group also before two names.
WEAK_TITLES = {"M", "Sr"}
SHORT_TITLES = {"Miss", "Dr", "Prof"}

#: What is found, the first that fits a place first. A group named `value` is the part to replace.
_NAME = r"[^\W\d_a-zа-я][^\W\d_]+(?:-[^\W\d_]+)*"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "access_key": r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])",
    "secret": r"(?P<label>(?i:password|passwd|pwd|secret|token|api_?key)\s*[=:])\s*[\"']?(?P<value>[^\s\"']{6,})",
    "hex_secret": r"(?<![0-9a-f])(?=[0-9a-f]*\d)[0-9a-f]{32,64}(?![0-9a-f])",
    "card": r"(?<![\d.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-])",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?![\w-])",
    "name": rf"\b(?:(?:{'|'.join(t for ts in TITLES.values() for t in ts)})\.? )+(?P<name>{_NAME}(?: {_NAME})?)",
}
_FIND = re.compile("|".join(f"(?P<{kind}_>{pattern})" for kind, pattern in PATTERNS.items()))
#: Texts without any of these, and without a title, hold no entity.
_MARKS = re.compile(r"[\d@=:]")
_TITLE_TEXTS = tuple(f"{t}{end}" for ts in TITLES.values() for t in ts for end in (" ", ". "))
#: Attempts at one length before a surrogate gets another character, where the form allows any length.
LONGER_AFTER = 4
#: Kinds whose surrogates always keep their length.
FIXED_LENGTH = ("access_key", "hex_secret", "card", "ip", "ssn", "phone")
NAME_KINDS = ("name_f", "name_m", "surname")
_GROUPS = {"secret_": "value", "name_": "name"}


def _first_name_kind(titles: list[str], first: str, known: str | None) -> str:
    """The kind of a first name, by the gender that its titles, the same name before or its own form tells."""
    for gender in "fm":
        if not set(titles).isdisjoint(TITLES[gender]):
            return f"name_{gender}"
    if known in ("name_f", "name_m"):
        return known
    for (_, gender), names in FIRST_NAMES.items():
        if first.capitalize() in names:
            return f"name_{gender}"
    return "name_f" if first.lower().endswith(("a", "а", "я")) else "name_m"


def _is_name(titles: list[str], full_stop: bool, words: list[str]) -> bool:
    """Whether titles make a name of the words after them, which may be a job, a size or a brand."""
    if any(words[0] in own for own in TITLES.values()):
        return False
    known = any(words[0].capitalize() in names for names in FIRST_NAMES.values())
    if full_stop or known or not set(titles) <= WEAK_TITLES | SHORT_TITLES:
        return True
    return len(words) > 1 and not set(titles) <= WEAK_TITLES


def _is_secret(label: str, value: str) -> bool:
    """Whether a labelled value looks like a secret and not like the next word of a sentence."""
    spoken = re.match("secret|token", label, re.IGNORECASE) and label.endswith(":")
    return not spoken or not re.fullmatch(r"[^\W\d_]?[^\W\d_A-Z]*[.,;:!?)]*", value)


def find_entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, value) of every entity, in order; the kind of a first name tells its gender.

    A value without a letter or digit, such as a password masked by stars, tells nothing and is none.
    """
    if not _MARKS.search(text) and not any(t in text for t in _TITLE_TEXTS):
        return
    found, names, repeated = [], {}, set()
    for match in _FIND.finditer(text):
        group = next(f"{k}_" for k in PATTERNS if match[f"{k}_"] is not None)
        part = _GROUPS.get(group, group)
        start, end, value = match.start(part), match.end(part), match[part]
        if not any(c.isalpha() or c.isdigit() for c in value):
            continue
        if group == "secret_" and not _is_secret(match["label"], value):
            continue
        if group != "name_":
            found.append((start, end, group[:-1], value))
            continue
        titles = text[match.start() : start]
        if not _is_name(titles.replace(".", "").split(), "." in titles, value.split()):
            continue
        first, _, last = value.rpartition(" ")
        names.setdefault(last.lower(), "surname")
        if first:
            names[first.lower()] = _first_name_kind(titles.replace(".", "").split(), first, names.get(first.lower()))
            found.append((start, start + len(first), "name", first))
        found.append((end - len(last), end, "name", last))
        repeated.update({first, last} - {""})
    if repeated:
        taken, k = found.copy(), 0
        words = "|".join(map(re.escape, sorted(repeated)))
        for match in re.finditer(rf"(?<![^\W\d_])(?:{words})(?![^\W\d_])", text, re.IGNORECASE):
            while k < len(taken) and taken[k][1] <= match.start():
                k += 1
            free = k == len(taken) or taken[k][0] >= match.end()
            if free and not match[0][0].islower() and match[0].lower() in names:
                found.append((*match.span(), "name", match[0]))
        found.sort()
    for start, end, kind, value in found:
        yield start, end, names[value.lower()] if kind == "name" else kind, value


def same_form(kind: str, value: str) -> str:
    """What all ways to write an entity have in common."""
    if kind in ("phone", "card"):
        return re.sub(r"[^\d+]", "", value)
    return value.lower() if kind == "email" or kind in NAME_KINDS else value


def written_like(kind: str, new: str, value: str) -> str:
    """A surrogate with the grouping or capitals of the value that it replaces."""
    if kind in ("phone", "card"):
        digits = iter(new.lstrip("+"))
        return re.sub(r"\d", lambda _: next(digits), value) + "".join(digits)
    return new.upper() if kind in NAME_KINDS and value.isupper() else new


def script_of(name: str) -> str:
    """The script of a name's first letter, such as latin, cyrillic, greek or cjk."""
    return character_name(name[0], "").partition(" ")[0].lower()


class Draws:
    """Numbers drawn with a key for one entity and attempt."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int):
        self.blocks = (
            hmac.digest(key, f"{kind}\0{attempt}\0{k}\0{value}".encode(), hashlib.sha256) for k in count()
        )
        self.bytes = (b for block in self.blocks for b in block)

    def below(self, n: int) -> int:
        return (next(self.bytes) << 16 | next(self.bytes) << 8 | next(self.bytes)) % n

    def alike(self, text: str) -> str:
        """`text` with every digit and letter replaced by one of its sort."""
        hexadecimal = re.fullmatch(r"(?=.*\d)(?=.*[a-f])[0-9a-f]+", text)
        out = []
        for c in text:
            if hexadecimal:
                c = "0123456789abcdef"[self.below(16)]
            elif c.isdigit():
                c = str(self.below(10))
            elif c.isascii() and c.isalpha():
                letter = chr(97 + self.below(26))
                c = letter.upper() if c.isupper() else letter
            elif c.isalpha():
                # Letters of one script and case stand together.
                near = [n for n in map(chr, range(ord(c) & ~31, ord(c) | 31)) if category(n) == category(c)]
                c = near[self.below(len(near))] if near else c
            out.append(c)
        return "".join(out)


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of an entity, given in its common form, of the same type.

    Later attempts at names, e-mail addresses and passwords are longer, so that one is free
    however many entities share a form. Numbers keep their length.
    """
    draw = Draws(key, kind, value, attempt)
    more = attempt // LONGER_AFTER
    if kind == "email":
        name, _, domain = value.rpartition("@")
        return f"{draw.alike(name + more * 'x')}@{draw.alike(domain.partition('.')[0])}.example"
    if kind not in (*NAME_KINDS, *FIXED_LENGTH):
        value += more * ("0" if value[-1].isdigit() else "x")
    if kind == "access_key":
        return value[:4] + draw.alike(value[4:])
    if kind == "ip":
        # Private addresses, then reserved ones.
        network = 240 + draw.below(15) if attempt else 10
        return ".".join(map(str, [network, *(draw.below(256) for _ in range(3))]))
    if kind == "phone":
        code = re.match(r"\+(?:[17]|\d\d)|", value)[0]
        return code + draw.alike(value[len(code) :])
    if kind == "card":
        new = value[0] + draw.alike(value[1:])
        digits = [int(c) for c in new if c.isdigit()]
        rest = sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits[:-1])))
        return new[:-1] + str(-rest % 10)
    if kind in NAME_KINDS:
        script = script_of(value)
        if script not in SURNAMES:
            return draw.alike(value + more * value[-1])
        if kind == "surname":
            starts, ends = SURNAMES[script]
            name = starts[draw.below(len(starts))] + "".join(ends[draw.below(len(ends))] for _ in range(more + 1))
        else:
            # One first name, then double ones.
            names = FIRST_NAMES[script, kind[-1]]
            name = "-".join(names[draw.below(len(names))] for _ in range(1 + (attempt + 2) // 3))
        if kind == "surname" and value.endswith(("ва", "на", "ая")):
            name = name[:-2] + "ая" if name.endswith("ий") else name + "а" * name.endswith("в")
        return name
    return draw.alike(value)


def replace_entities(text: str, surrogates: dict[str, str]) -> str:
    """`text` with its entities replaced; those without a surrogate stay."""
    out, at = [], 0
    for start, end, kind, value in find_entities(text):
        new = surrogates.get(f"{kind}:{same_form(kind, value)}")
        out += [text[at:start], value if new is None else written_like(kind, new, value)]
        at = end
    return "".join([*out, text[at:]])


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, surrogate) for distinct entities, with no surrogate used twice or equal to an entity.

    Surrogates that differ only in letter case or grouping count as equal.
    """

    @F.pandas_udf("string")
    def draw(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *row) for row in zip(kind, value, attempt)], dtype=object)

    drawn = entities.select("kind", "value", F.lit(0).alias("attempt"))
    written = F.lower(F.regexp_replace("surrogate", r"[ .()-]", ""))
    real = entities.select(F.col("value").alias("surrogate")).select(written.alias("plain")).distinct().withColumn("taken", F.lit(True))
    while True:
        drawn = stored(drawn.withColumn("surrogate", draw("kind", "value", "attempt")), "surrogates")
        plain = drawn.withColumn("plain", written)
        first = plain.groupBy("plain").agg(F.min(F.struct("kind", "value")).alias("owner"))
        checked = plain.join(first, "plain").join(real, "plain", "left")
        clash = F.col("taken").isNotNull() | (F.col("owner") != F.struct("kind", "value"))
        checked = checked.select("kind", "value", "surrogate", "attempt", clash.alias("clash"))
        if checked.where("clash").isEmpty():
            return drawn.drop("attempt")
        drawn = checked.select("kind", "value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def replace_pii(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with surrogates in place of personal data, and all other columns as they are.

    A text without personal data, empty or NULL stays the same. Ids may repeat.
    """

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [
            (doc, kind, value)
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for kind, value in sorted({(k, same_form(k, v)) for _, _, k, v in find_entities(text or "")})
        ]
        columns = zip(*found) if found else ([], [], [])
        types = (pa.int64(), pa.string(), pa.string())
        return pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)], ["doc", "kind", "value"])

    found = stored(map_texts(docs, [id_col, text_col], "doc bigint, kind string, value string", find), "entities")
    surrogates = assign_surrogates(found.select("kind", "value").distinct(), key)
    entry = F.struct(F.concat_ws(":", "kind", "value"), "surrogate")
    own = (
        found.join(surrogates, ["kind", "value"])
        .groupBy("doc")
        .agg(F.map_from_entries(F.collect_set(entry)).alias("_surrogates"))
        .withColumnRenamed("doc", "_doc")
    )

    @F.pandas_udf("string")
    def replaced(text: pd.Series, surrogates: pd.Series) -> pd.Series:
        pairs = zip(text, surrogates)
        return pd.Series([t if s is None else replace_entities(t, dict(s)) for t, s in pairs], dtype=object)

    joined = docs.join(own, docs[id_col] == own["_doc"], "left")
    return joined.withColumn(text_col, replaced(text_col, "_surrogates")).drop("_doc", "_surrogates")


def run_pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, under a key for demonstration."""
    return replace_pii(read_table(spark, folder, "documents"), key=b"demonstration key")
