"""Find secrets in texts: known formats by pattern, others by the entropy of a sliding window."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known formats in order: pattern, group that counts, its least length.
FORMATS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: The same matches as the last two formats, found faster: a run that is too short holds no longer one.
_LONG = {"access": re.compile(r"AKIA[A-Z0-9]{16,}"), "hex": re.compile(r"[0-9a-f]{24,}")}

#: Characters over which entropy is measured at a time.
WINDOW = 20
#: Character classes, narrowest first: all characters of a candidate, and the bits per character that give it away.
CLASSES = {
    "digits": (re.compile(r"[0-9]+"), math.inf),
    "letters": (re.compile(r"[a-z]+|[A-Z]+|[A-Z][a-z]+"), math.inf),
    "hexadecimal": (re.compile(r"[0-9a-fA-F]+"), 3.2),
    "alphanumeric": (re.compile(r"[0-9A-Za-z]+"), 3.7),
    "base64": (re.compile(r"[0-9A-Za-z+/=_-]+"), 3.9),
}
_CANDIDATE = re.compile(r"[0-9A-Za-z+/=_-]{20,}")
#: Candidates that are no secrets: UUIDs and placeholders.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|.*(?i:example|placeholder|xxxx).*")
#: Words and numbers joined by signs. A word has one case, or capitals only where a word within it begins.
_WORD = r"([A-Z]+|[A-Z]?[a-z]+([A-Z][a-z]+)*|[0-9]+)"
_NAME = re.compile(rf"{_WORD}([-_/=+]+{_WORD})*[-_/=+]*")
_INNER_CAPITAL = re.compile(r"(?<=[a-z])[A-Z]")


def entropy_peaks(text: str, least: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Where windows of ``text`` have at least ``least`` bits per character; windows that overlap are one.

    Each step takes one character out of the counts and puts one in.
    """
    counts: dict[str, int] = {}
    term = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    total, start, end = 0.0, -1, -1
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        total += term[n + 1] - term[n] if n < window else 0.0
        counts[char] = n + 1
        if i >= window - 1:
            if math.log2(window) - total / window >= least - 1e-9:
                if end <= i - window and start >= 0:
                    yield start, end
                    start = -1
                start, end = (i - window + 1 if start < 0 else start), i + 1
            gone = text[i - window + 1]
            n = counts[gone]
            total -= term[n] - term[n - 1]
            counts[gone] = n - 1
    if start >= 0:
        yield start, end


def is_name(text: str) -> bool:
    """Whether ``text`` is made of words and numbers, such as ``release-notes`` or ``getElementById``.

    Random letters rarely have this form, and then mostly too many capitals.
    """
    return bool(_NAME.fullmatch(text)) and 4 * len(_INNER_CAPITAL.findall(text)) <= len(text)


def _outside(start: int, end: int, known: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """The parts of a span that no known find covers; ``known`` is sorted."""
    for s, e, _ in known:
        if s < end and start < e:
            if start < s:
                yield start, s
            start = e
    if start < end:
        yield start, end


def find_secrets(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """``(start, end, kind)`` of the known formats, and of strings of high entropy outside them."""
    known = []
    for order, (kind, (pattern, group, least)) in enumerate(FORMATS.items()):
        for m in _LONG.get(kind, pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                known.append((m.start(), order, m.end(), kind))
    known = [(start, end, kind) for start, _, end, kind in sorted(known)]
    found = []
    for m in _CANDIDATE.finditer(text):
        for start, end in _outside(m.start(), m.end(), known):
            # Signs that join a part to a known find aren't its own.
            if start > m.start():
                start += len(text[start:end]) - len(text[start:end].lstrip("+/=_-"))
            own = text[start:end].rstrip("+/=_-") if end < m.end() else text[start:end]
            if len(own) < WINDOW or ALLOWED.fullmatch(own) or is_name(own):
                continue
            least = next(bits for pattern, bits in CLASSES.values() if pattern.fullmatch(own))
            found += [(start + a, start + b, "entropy") for a, b in entropy_peaks(own, least)]
    return known, found


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan(column: pa.Array) -> pa.Array:
    rows = []
    for text in column:
        known, found = find_secrets(text.as_py() or "")
        kinds = [kind for *_, kind in known]
        rows.append([*map(kinds.count, FORMATS), _joined(known), _joined(sorted(known + found, key=lambda s: s[0]))])
    names, kinds = ["n_assign", "n_access", "n_hex", "base", "spans"], [pa.int64()] * 3 + [pa.string()] * 2
    return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Find the secrets in every whole text of ``docs(doc_id, text, ...)``.

    Returns one row for each input row: ``doc_id``, the number of finds of each
    known format, ``base_sha256`` over these, and ``spans``, all finds as
    ``kind:start:end`` in characters, in order. A null or empty text has none.
    """
    scan = F.arrow_udf(_scan, "struct<n_assign: bigint, n_access: bigint, n_hex: bigint, base: string, spans: string>")
    scanned = docs.select("doc_id", scan("text").alias("s"))
    return scanned.select("doc_id", "s.n_assign", "s.n_access", "s.n_hex", F.sha2("s.base", 256).alias("base_sha256"), "s.spans")
