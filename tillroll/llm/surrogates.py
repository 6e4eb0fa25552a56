"""Personal data: replace what identifies people by surrogates of the same kind.

Found are e-mail addresses, telephone numbers, IP addresses, payment card numbers and IBANs (by their
check digits), street addresses with a house number, and names. A name is shown by a title such as
``Mrs``, a label (``Name: Ann Lee``), the end of a letter, or an e-mail address made of the same words.
Its words are then also found elsewhere in the same text.

Telephone numbers have a country code behind ``+`` or ``00``, or a national form that their grouping
shows: three, three and four digits, or an area code that starts with 0. Numbers without any grouping
look like other numbers and are found only behind a word such as ``Tel.``.

A surrogate is drawn by a keyed hash of the value. It keeps the form: a telephone number its
country and punctuation, a card number or IBAN right check digits, a name its script, its gender by the
titles of all texts (open if they disagree), and its capitals. The same value gets the same surrogate in all texts, however it is
written. Different values get different ones: surrogates of all texts are compared with each other
and with the values themselves, and of those that are equal all but one are drawn again.

Null texts stay null. Texts without personal data stay as they are and take no part in a join.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.storage import reliable_checkpoint

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
_IBAN = re.compile(r"[A-Z]{2}\d\d(?<!\w[A-Z]{2}\d\d)(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", re.ASCII)
_STREET = re.compile(
    r"(?<![\w.,-])(?!(?:19|20)\d\d )\d{1,5}[A-Za-z]? (?:[A-Z][a-z]+ ){1,3}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Boulevard|Blvd|Terrace|Crescent)(?!\w)"
    r"|(?<!\w)[A-ZÄÖÜ][a-zäöü]+(?:stra(?:ß|ss)e|gasse|allee|str\.) \d{1,4}[a-z]?(?!\w)"
)
_PHONE = re.compile(r"(?<![\w+])\+\d{1,3}(?:[ ./-]?\(?\d{1,5}\)?){2,6}(?!\w)")
_DATE = r"(?!(?:\d{1,2}[./ -]){1,2}(?:19|20)\d\d(?!\d))"
_DIGITS = re.compile(r"[0-9(][0-9 ()./-]{6,}")  # part of every telephone number; quick to rule out
_NATIONAL = re.compile(
    rf"(?<![\w+])(?<!\d[ .,/:-]){_DATE}(?:"
    r"00 ?[1-9]\d{0,2}(?:[ ./-]?\(?\d{1,8}\)?){1,6}"
    r"|(?:1[ .-]?)?(?:\([2-9]\d\d\)[ .-]?\d{3}[ .-]?|[2-9]\d\d[ .-]\d{3}[ .-])\d{4}"
    r"|0[1-9]([ .-])\d\d(?:\1\d\d){3}"
    r"|(?:\(0\d{1,5}\) ?[/-]? ?|0[1-9]\d{1,4} ?[ ./-] ?|0[1-9] ?[ ./-] ?(?=\d{3}))\d{2,8}(?:[ .-]\d{2,5}){0,3}"
    r")(?!\w|[ .,/:-]?\d)", re.ASCII,
)
_NAMED_PHONE = re.compile(
    r"(?i:(?<!\w)(?:tel|telefon|telephone|phone|fax|mobile?|handy|cell|тел|телефон)(?: (?:no|number))?[.:]{0,2} ?)"
    r"([0-9]{7,15}|[0-9]{3}[ .-][0-9]{4})(?!\w|[ .-]?[0-9])"
)
_IP6 = re.compile(r"(?<![\w:.])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){0,7}(?:::)?(?!\w|:\w)", re.ASCII)
_IP = re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)", re.ASCII)
_CARD = re.compile(r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])", re.ASCII)
# Titles by the gender that they tell; ``x`` is open.
TITLES = {
    "m": "Mr Mister Herr Herrn Monsieur Señor Signor Sr господин г-н",
    "f": "Mrs Ms Miss Frau Madame Mme Mlle Señora Señorita Signora Sra госпожа г-жа",
    "x": "Dr Prof Professor Doctor Doktor доктор",
}
_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles.split()}
_NAME_WORD = r"[^\W\d_a-zа-я][^\W\d_]*(?:['’-][^\W\d_]+)*"
_NAME = re.compile(
    rf"(?<!\w)({'|'.join(sorted(_GENDER, key=len, reverse=True))})\.?[ ]((?:(?:{_NAME_WORD}|[^\W\d_a-zа-я]\.)[ ]){{0,2}}{_NAME_WORD})(?!\w)"
)
_WORD = re.compile(_NAME_WORD)
_LABELLED = re.compile(
    rf"(?m)(?:^|[.;,(])[ ]?(?i:name|full name|signed(?: by)?|attn|nom|nombre|имя):?(?<=:)[ ]((?:{_NAME_WORD}[ ]){{1,2}}{_NAME_WORD})(?!\w)"
    rf"|(?i:regards|sincerely|gr(?:ü|ue)(?:ß|ss)en?|cordialement|saludos|уважением),?[ ]*\n\s*((?:{_NAME_WORD}[ ]){{1,2}}{_NAME_WORD})[ ]*$"
)

# Syllables and endings of invented names. Other scripts get letters of their own.
_SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga ka ke ko la le li lo ma me mi mo na ne ni no pa ra re ri ro sa se so ta te ti to va ve vi".split(),
    "cyrillic": "ба бе бо ва ве ви да де до за зо ка ке ко ла ле ли ло ма ме ми мо на не ни но па ра ре ри ро са се со та те ти то".split(),
}
_ENDINGS = {
    ("latin", "given", "m"): "n rd s l".split(), ("latin", "given", "f"): "na ra lia sa".split(), ("latin", "given", "x"): "ny ris".split(),
    ("latin", "family"): "ner man sen rd".split(),
    ("cyrillic", "given", "m"): "н р с л".split(), ("cyrillic", "given", "f"): "на ра лия са".split(), ("cyrillic", "given", "x"): "ня ша".split(),
    ("cyrillic", "family", "m"): "нов ров лин".split(), ("cyrillic", "family", "f"): "нова рова лина".split(), ("cyrillic", "family", "x"): "нко рук".split(),
}

VALUE = "struct<kind:string,form:string,value:string>"
_VALUE = pa.list_(pa.struct([(n, pa.string()) for n in ("kind", "form", "value")]))


def _check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        doubled = int(digit) * (2 - i % 2)
        total += doubled - 9 * (doubled > 9)
    return str(-total % 10)


def _national(number: str) -> str | None:
    """The digits of a telephone number without ``+``, its country code first if it is known; null for other numbers."""
    digits = re.sub(r"\D", "", number)
    if digits.startswith("00"):
        grouped = digits == number or max(map(len, re.findall(r"\d+", number))) > 2  # else pairs of any meaning
        return digits[2:] if grouped and 8 <= len(digits) - 2 <= 15 else None
    if digits.startswith("0"):
        return digits if 9 <= len(digits) <= 12 else None
    return "1" + digits if len(digits) == 10 else digits


def _country(digits: str) -> str:
    """What a surrogate keeps of a telephone number: its country code, or the 0 before an area code."""
    return "" if len(digits) < 8 else digits[: 1 if digits[0] in "017" else 2]


def _script(word: str) -> str:
    first = ord(word[0])
    return "latin" if first < 0x250 else "cyrillic" if 0x400 <= first < 0x530 else "other"


# What a text must hold for the patterns above to find anything; far quicker to look for.
_STREETS = ("Street", "Road", "Avenue", "Lane", "Boulevard", "Terrace", "Crescent", " St", " Rd", " Ave", " Ln", " Blvd", "straße", "strasse", "gasse", "allee", "str.")
_PHONE_WORDS = ("tel", "phone", "fax", "mobil", "handy", "cell", "тел")
_LABELS = ("name:", "signed:", "signed by:", "attn:", "nom:", "nombre:", "имя:")
_ENDS = ("regards", "sincerely", "grüß", "gruess", "grüss", "grueß", "cordialement", "saludos", "уважением")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Places of e-mail addresses, looked for from each ``@`` outwards, so that no stretch is read again and again."""
    end = at = 0
    while (sign := text.find("@", at)) >= 0:
        start = end + len(text[end:sign].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, sign + 1)
        end = at = sign + 1
        if domain and start < sign:
            end = at = domain.end()
            yield start, end


def _iban(country: str, account: str) -> str:
    """An IBAN with right check digits."""
    number = int("".join(str(int(c, 36)) for c in f"{account}{country}00"))
    return f"{country}{98 - number % 97:02}{account}"


def mentions(text: str | None) -> list[tuple[int, int, str, str, str]]:
    """(start, end, kind, form, value) of all personal data in a text, in order, without overlaps.

    ``value`` is the same for all ways to write it, ``form`` says what a surrogate must keep."""
    if not text:
        return []
    found, small = [], text.lower()
    if "@" in text:
        found += [(start, end, "email", "", text[start:end].lower()) for start, end in _emails(text)]
    emails = [f[4] for f in found]
    if "+" in text:
        for m in _PHONE.finditer(text):
            digits = re.sub(r"\D", "", m[0])
            if 8 <= len(digits) <= 15:
                found.append((*m.span(), "phone", _country(digits), digits))
    if _DIGITS.search(text):
        national = [m.span() for m in _NATIONAL.finditer(text) if not m[0].isdigit()]
        named = _NAMED_PHONE.finditer(text) if any(word in small for word in _PHONE_WORDS) else ()
        for start, end in [*national, *(m.span(1) for m in named)]:
            if digits := _national(text[start:end]):
                found.append((start, end, "phone", _country(digits), digits))
    found += [(*m.span(), "ip", "", m[0]) for m in _IP.finditer(text)]
    if "::" in text or text.count(":") > 6:
        for m in _IP6.finditer(text):
            with suppress(ValueError):
                found.append((*m.span(), "ip", "6", str(ipaddress.IPv6Address(m[0]))))
    for m in _CARD.finditer(text):
        digits = re.sub(r"\D", "", m[0])
        if _check_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1:
            found.append((*m.span(), "card", "", digits))
    for m in _IBAN.finditer(text):
        value = m[0].replace(" ", "")
        if _iban(value[:2], value[4:]) == value:
            found.append((*m.span(), "iban", "", value))
    if any(word in text for word in _STREETS):
        found += [(*m.span(), "street", "", m[0].lower()) for m in _STREET.finditer(text)]
    found += _names(text, small, emails)
    kept, end = [], 0
    for mention in sorted(found, key=lambda f: (f[0], -f[1])):
        if mention[0] >= end:
            kept.append(mention)
            end = mention[1]
    return kept


def _names(text: str, small: str, emails: list[str]) -> list[tuple[int, int, str, str, str]]:
    shown = [(_GENDER[m[1]], m[2]) for m in _NAME.finditer(text)]
    if ":" in text and any(label in small for label in _LABELS) or "\n" in text and any(end in small for end in _ENDS):
        shown += [("x", m[1] or m[2]) for m in _LABELLED.finditer(text)]
    for email in dict.fromkeys(emails):
        words = re.split(r"[._-]", email.partition("@")[0])
        if 1 < len(words) < 4 and all(len(w) > 1 and w.isalpha() for w in words):
            name = " ".join(w.capitalize() for w in words)
            shown += [("x", name)] if name in text else []
    known = {}
    for gender, name in shown:
        words = _WORD.findall(name)
        for i, word in enumerate(words):
            role = "family" if i == len(words) - 1 else "given"
            script = _script(word)
            kept = (script, role) if (script, role) in _ENDINGS else (script, role, gender)
            if len(word) > 1:
                known.setdefault(word.lower(), (role, " ".join(kept), word.lower()))
    if not known:
        return []
    return [(*m.span(), *known[m[0].lower()]) for m in _WORD.finditer(text) if m[0].lower() in known]


def surrogate(key: str, kind: str, form: str, value: str, draw: int) -> str:
    """The surrogate of a value, drawn by a keyed hash; each ``draw`` gives another."""
    seed = hashlib.blake2b(f"{kind}\0{form}\0{value}\0{draw}".encode(), key=hashlib.sha256(key.encode()).digest()).digest()
    state = int.from_bytes(seed, "big")

    def pick(choices):
        nonlocal state, seed
        if state < 1 << 64:
            seed = hashlib.blake2b(seed).digest()
            state = int.from_bytes(seed, "big")
        state, at = divmod(state, len(choices))
        return choices[at]

    def like(text: str) -> str:
        """Letters and digits of the same script in place of others."""
        return "".join(
            pick("0123456789") if c.isdigit() else pick("abcdefghijklmnopqrstuvwxyz") if "a" <= c <= "z"
            else chr(ord(c) // 16 * 16 + pick(range(16))) if c.isalpha() else c for c in text
        )

    if kind == "email":
        name, _, domain = value.partition("@")
        host, _, top = domain.rpartition(".")
        return f"{like(name)}@{like(host)}.{top}"
    if kind == "phone":
        return form + pick("23456789") + "".join(pick("0123456789") for _ in value[len(form) + 1 :])
    if kind == "ip" and form:
        return ":".join(f"{pick(range(low, high)):x}" for low, high in [(0x2000, 0x4000), *[(0x1000, 0x10000)] * 7])
    if kind == "ip":
        return ".".join([str(pick(range(1, 224))), *(str(pick(range(256))) for _ in range(3))])
    if kind == "card":
        digits = value[0] + "".join(pick("0123456789") for _ in value[1:-1])
        return digits + _check_digit(digits)
    if kind == "iban":
        return _iban(value[:2], "".join(pick("0123456789") if c.isdigit() else pick("ABCDEFGHJKLMNPRSTUVWXYZ") for c in value[4:]))
    if kind == "street":
        name = ("".join(pick(_SYLLABLES["latin"]) for _ in range(3 + draw // 4)) + pick("nrt")).capitalize()
        number = "".join(pick("123456789") if c.isdigit() else c for c in re.search(r"\d+[a-z]?", value)[0])
        return f"{number} {name} {value.split()[-1].capitalize()}" if value[0].isdigit() else f"{name}{re.search(r'stra(ß|ss)e|gasse|allee|str[.]', value)[0]} {number}"
    script = form.split(" ")[0]
    if script not in _SYLLABLES:
        return like(value)
    return "".join(pick(_SYLLABLES[script]) for _ in range(3 + draw // 4)) + pick(_ENDINGS[tuple(form.split(" "))])


def written(mention: str, kind: str, value: str) -> str:
    """A surrogate in the way in which the text writes the value."""
    if kind in ("phone", "card"):
        # A number may be written without its country code, or with 00 before it.
        n = sum(c.isdigit() for c in mention)
        digits = iter(value.rjust(n, "0")[-n:])
        return re.sub(r"\d", lambda _: next(digits), mention)
    if kind == "iban":
        letters = iter(value)
        return re.sub(r"\w", lambda _: next(letters), mention)
    if kind in ("given", "family"):
        return value.upper() if mention.isupper() else value.capitalize()
    return value


def _values(text: Column) -> Column:
    """The different values of a text, as an array that is never null."""

    @F.arrow_udf(f"array<{VALUE}>")
    def values(texts: pa.Array) -> pa.Array:
        found = (sorted({m[2:] for m in mentions(t.as_py())}) for t in texts)
        return pa.array([[dict(zip(("kind", "form", "value"), v, strict=True)) for v in own] for own in found], _VALUE)

    return values(text)


def _drawn(key: str, draw: int) -> Column:
    @F.arrow_udf("string")
    def drawn(kinds: pa.Array, forms: pa.Array, values: pa.Array) -> pa.Array:
        rows = zip(kinds.to_pylist(), forms.to_pylist(), values.to_pylist(), strict=True)
        return pa.array([surrogate(key, *row, draw) for row in rows], pa.string())

    return drawn("kind", "form", "value")


def assign(values: DataFrame, key: str) -> DataFrame:
    """``kind``, ``form`` and ``value`` of all different values, each with a ``surrogate`` of its own.

    A name whose texts tell different genders, or only some of them one, is one value."""
    told = F.array_distinct(F.filter(F.collect_set("form"), lambda f: ~f.endswith(" x")))
    form = F.when(F.size(told) == 1, told[0]).otherwise(F.regexp_replace(F.min("form"), " [mf]$", " x"))
    values = reliable_checkpoint(values.select("kind", "form", "value").distinct().groupBy("kind", "value").agg(form.alias("form")).select("kind", "form", "value"))
    taken = values.select("kind", F.col("value").alias("surrogate"), F.lit(0).alias("turn"), "form", "value")
    settled, left, draw = None, values, 0
    while settled is None or not left.isEmpty():
        drawn = left.select("kind", _drawn(key, draw).alias("surrogate"), F.lit(2).alias("turn"), "form", "value")
        claims = taken.union(drawn) if settled is None else taken.union(settled.withColumn("turn", F.lit(1)).select(taken.columns)).union(drawn)
        order = Window.partitionBy("kind", "surrogate").orderBy("turn", "form", "value")
        judged = reliable_checkpoint(claims.withColumn("place", F.row_number().over(order)).where("turn > 0"))
        settled = judged.where("turn = 1 or place = 1").select("kind", "form", "value", "surrogate")
        left = judged.where("turn = 2 and place > 1").select("kind", "form", "value")
        draw += 1
    return settled


def replace(documents: DataFrame, id_col: str, text_col: str, key: str) -> DataFrame:
    """One row per document: ``id_col``, ``text`` with all personal data replaced, ``replaced`` (the
    number of places) and ``kinds`` (what was found, sorted).

    ``key`` is a secret: who knows it can test whether a surrogate stands for a given value."""
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = reliable_checkpoint(texts.select("id", F.explode(_values(F.col("text"))).alias("v")).select("id", "v.*").distinct())
    known = found.select("id", "kind", "value").distinct().join(assign(found, key).drop("form"), ["kind", "value"])
    entry = F.struct(F.concat_ws(" ", "kind", "value").alias("value"), F.col("surrogate"))
    known = reliable_checkpoint(known.groupBy("id").agg(F.collect_list(entry).alias("known")))

    @F.arrow_udf("boolean")
    def personal(batch: pa.Array) -> pa.Array:
        return pa.array([bool(mentions(t.as_py())) for t in batch], pa.bool_())

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changed, counts, kinds = [], [], []
            for text, known in zip(batch.column("text").to_pylist(), batch.column("known").to_pylist(), strict=True):
                named = {k["value"]: k["surrogate"] for k in known}
                parts, at, own = [], 0, mentions(text)
                for start, end, kind, _, value in own:
                    parts += [text[at:start], written(text[start:end], kind, named[f"{kind} {value}"])]
                    at = end
                changed.append("".join([*parts, text[at:]]))
                counts.append(len(own))
                kinds.append(sorted({m[2] for m in own}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(changed, pa.string()), pa.array(counts, pa.int32()), pa.array(kinds, pa.list_(pa.string()))],
                ["id", "text", "replaced", "kinds"],
            )

    marked = texts.withColumn("personal", personal("text"))
    joined = marked.where("personal").join(known.withColumnRenamed("id", "own"), F.col("id").eqNullSafe(F.col("own")))
    id_type = texts.schema["id"].dataType.simpleString()
    changed = joined.select("id", "text", "known").mapInArrow(rewrite, f"id {id_type}, text string, replaced int, kinds array<string>")
    clean = marked.where("not personal").select("id", "text", F.lit(0).alias("replaced"), F.array().cast("array<string>").alias("kinds"))
    return clean.union(changed).withColumnRenamed("id", id_col)
