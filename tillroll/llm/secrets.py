"""Secret scans: find credentials in texts, and cut them out.

Three kinds have a known form: a value assigned to a name such as ``password`` (``assign``),
an access key id (``access``) and a long hexadecimal number (``hex``). A fourth (``random``)
needs none: a byte-pair vocabulary has learned the strings that people write, so it spells
natural text with few tokens and random strings with many. Long unbroken strings with few
characters per token are reported, unless they are known digests or identifiers: hexadecimal
numbers, UUIDs, plain numbers and dates, or digests behind the name of their method. Of a string
that a known form covers in part, the other parts are looked at. Left out are strings of under 20
characters, and strings without a digit in which no capital follows a small letter: random keys of
small letters only, or of capitals only, are not found.

Spans count characters from 0, the end exclusive. Null and empty texts have none.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
SPAN = "struct<kind:string,start:int,end:int,secret_start:int>"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_NAMED = re.compile(r"(?i:passw|secret|token|api)", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")  # the same as runs of any length, of which those of 18 or more stay
_HEX = re.compile(r"[0-9a-f]{16,}")

SHORTEST = 20  # characters of a random string
_STRING = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
_MIXED = re.compile(r"[a-z][A-Z]")
_DIGEST = re.compile(r"(?i:(?:md5|sha-?\d+|blake\w*|etag|integrity|checksum|digest)[\"']?\s*[:=-]?\s*[\"']?)$", re.ASCII)
_KNOWN = re.compile(
    r"(?:0x)?[0-9A-Fa-f]+|[\d_/=+-]+|(?i:urn-)?[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|(?i:md5|sha\d+)[-_=].*"
)
MOST_PER_TOKEN = 2.2  # characters; prose has 4 and more, random letters and digits 1.3 to 1.8


class Scanner:
    """Finds secrets; ``ranks`` are the lines of a vocabulary file in tiktoken's format."""

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.tokens = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, special_tokens={},
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        ).encode_ordinary

    def random(self, text: str, start: int, end: int) -> bool:
        """Whether the string looks random and is no known digest or identifier."""
        string = text[start:end]
        if not (any(c.isdigit() for c in string) and any(c.isalpha() for c in string) or _MIXED.search(string)):
            return False
        if _KNOWN.fullmatch(string) or _DIGEST.search(text, max(0, start - 24), start):
            return False
        return len(string) < MOST_PER_TOKEN * len(self.tokens(string))

    def spans(self, text: str | None) -> list[tuple[str, int, int, int]]:
        """(kind, start, end, start of the secret itself) by start, then kind as in KINDS."""
        if not text:
            return []
        found = []
        if _NAMED.search(text):
            found += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
        if "AKIA" in text:
            found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
        known: list[tuple[int, int]] = []  # without overlaps
        for start, end in sorted((start, end) for start, _, end, _ in found):
            if known and start <= known[-1][1]:
                known[-1] = (known[-1][0], max(end, known[-1][1]))
            else:
                known.append((start, end))
        first = 0
        for m in _STRING.finditer(text):
            while first < len(known) and known[first][1] <= m.start():
                first += 1
            last = first
            while last < len(known) and known[last][0] < m.end():
                last += 1
            at = m.start()
            for start, end in [*known[first:last], (m.end(), m.end())]:
                if start - at >= SHORTEST and self.random(text, at, start):
                    found.append((at, 3, start, at))
                at = max(at, end + (text[end : end + 1] in tuple("/_=-+")))  # without the mark that joins the parts
        return [(KINDS[kind], start, end, own) for start, kind, end, own in sorted(found)]


@lru_cache(1)
def _scanner(ranks: bytes) -> Scanner:
    return Scanner(ranks)


def find(text: Column, ranks: bytes) -> Column:
    """Spans of all secrets of a text column, as an array that is never null."""

    @F.arrow_udf(f"array<{SPAN}>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _scanner(ranks)
        kind = pa.list_(pa.struct([("kind", pa.string()), *((n, pa.int32()) for n in ("start", "end", "secret_start"))]))
        names = ("kind", "start", "end", "secret_start")
        for texts in batches:
            yield pa.array([[dict(zip(names, s, strict=True)) for s in scanner.spans(t.as_py())] for t in texts], kind)

    return spans(text)


def redact(text: Column, ranks: bytes, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; null for null."""

    @F.arrow_udf("string")
    def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _scanner(ranks)
        for texts in batches:
            yield pa.array([redact_text(t.as_py(), scanner, mark) for t in texts], pa.string())

    return redacted(text)


def redact_text(text: str | None, scanner: Scanner, mark: str) -> str | None:
    kept, at = [], 0
    for _, _, end, start in sorted(scanner.spans(text), key=lambda s: s[3]):
        if end > at:
            if start >= at:  # else the secret goes on from the one before
                kept += [text[at:start], mark]
            at = end
    return text if not kept else "".join([*kept, text[at:]])
