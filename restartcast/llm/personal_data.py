"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The field reads the stretches of a text around digits and at signs, also
written ones, as far as an entity could reach.  A stretch is cut into segments
of one to nine atoms (runs without white space); features of the whole segment,
such as its digits, separators and checksum, score it as an address, number or
plain text, and dynamic programming chooses boundaries and types together.

It learns from the patterns' own finds in a bounded sample of texts, each also
written in ways that the patterns do not match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restartcast.llm.sampling import least_hashed

KINDS = ("email", "ip", "card", "phone")
#: Longest entity in atoms, as in "ann at mail dot example dot co dot uk"; plain text is cut into single atoms.
LONGEST = 9
#: Longest entity of several atoms in characters.
WIDEST = 120
#: Characters of a text that are sampled together.
LONG = 20_000

_MAIL_TAIL = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAIL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_ATOM = re.compile(r"[^ \t-\r]+")
# The last branch is the word "at" before a host whose dots may be written out.
_TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]|at(?<![^ \t-\r]at)(?=[ \t-\r]++[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]|[ \t-\r]*+[(\[]dot[)\]]|[ \t-\r]++dot[ \t-\r]))")
_WRITTEN_AT = re.compile(r"@|[(\[]at[)\]]|\Aat\Z")
_WRITTEN_MAIL = re.compile(
    r"[A-Za-z0-9._%+-]++(?:\s*+(?:@|[(\[]at[)\]])\s*+|\s++at\s++)[A-Za-z0-9-]++(?:(?:\.|\s*+[(\[]dot[)\]]\s*+|\s++dot\s++)[A-Za-z0-9-]++)++"
)

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, kind, end) that the fixed patterns find, in order."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _MAIL_CHARACTERS:
            start -= 1
        found = _MAIL_TAIL.match(text, at) if start < at else None
        free = found.end() if found else at + 1
        if found:
            spans.append((start, 0, free))
        at = text.find("@", free)
    if _DIGIT.search(text):
        for m in _ADDRESS.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and passes_luhn(d):
                spans.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def stretches(text: str, known: Sequence[Span] = ()) -> Iterator[list[tuple[int, int]]]:
    """Atoms (start, end) around digits and at signs, with all atoms on both sides that the longest entity could take in.

    Atoms that touch a ``known`` span (in order) belong to no stretch.
    """
    reach, atoms, since, at = LONGEST - 1, [], None, 0
    trigger = _TRIGGER.search(text)
    for m in _ATOM.finditer(text) if trigger else ():
        start, end = m.span()
        while at < len(known) and known[at][2] <= start:
            at += 1
        taken = at < len(known) and known[at][0] < end
        triggered = trigger is not None and trigger.start() < end
        if triggered:
            trigger = _TRIGGER.search(text, end)
        if taken:
            if since is not None:
                yield atoms[: len(atoms) - max(0, since - reach)]
            atoms, since = [], None
            continue
        atoms.append((start, end))
        if triggered:
            since = 0
        elif since is not None:
            since += 1
            if since == 2 * reach:
                yield atoms[:-reach]
                atoms, since = atoms[-reach:], None
        elif trigger is None:
            return
        elif len(atoms) > reach:
            del atoms[0]
    if since is not None:
        yield atoms[: len(atoms) - max(0, since - reach)]


def _segments_from(text: str, atoms: list[tuple[int, int]], i: int) -> Iterator[tuple[int, bool]]:
    """Segments that begin with atom ``i``: the atom after the last, and whether the segment can be an entity.

    An entity has an at sign, or has 1 to 19 digits on one line and no word without digits.
    It does not go on after a comma or the like at the end of an atom.
    """
    at = parted = ended = False
    digits = 0
    for j in range(i + 1, min(i + LONGEST, len(atoms)) + 1):
        start, end = atoms[j - 1]
        if j > i + 1 and end - atoms[i][0] > WIDEST:
            return
        atom = text[start:end]
        at = at or _WRITTEN_AT.search(atom) is not None
        own = len(_DIGIT.findall(atom))
        digits += own
        parted = parted or (not own and any(map(str.isalpha, atom))) or (j > i + 1 and "\n" in text[atoms[j - 2][1] : start])
        entity = not ended and (at or (0 < digits <= 19 and not parted))
        if entity or j == i + 1:
            yield j, entity
        ended = ended or atom[-1] in ",;!?"


def _features(text: str, before: str, after: str) -> list[float]:
    """What a whole segment looks like; the first value is constant."""
    digits = "".join(c for c in text if "0" <= c <= "9")
    letters = sum(c.isalpha() for c in text)
    groups = re.findall("[0-9]+", text)
    inner = re.sub("[A-Za-z0-9]+", "", text.strip(".,;:!?()"))
    numbers = [int(g[:4]) for g in groups]
    n = len(digits)
    goes_on = after.startswith(("dot ", "(dot)", "[dot]"))
    return [
        1.0,
        *(float(low <= n <= high) for low, high in ((0, 0), (1, 6), (7, 9), (10, 11), (12, 13), (14, 19), (20, 10**9))),
        float("@" in text and letters > 3),
        float("@" in text and "." in text.rpartition("@")[2].strip(".,;")),
        float(_WRITTEN_MAIL.fullmatch(text.strip(".,;:!?()<>\"'")) is not None and not goes_on),
        float("(at)" in text or "[at]" in text or " at " in text),
        float("(dot)" in text or "[dot]" in text or " dot " in text),
        float(letters == 0),
        min(letters, 20) / 10,
        float(len(groups) == 4 and max(numbers) <= 255),
        float(len(groups) == 4 and n <= 12 and set(inner) <= set(". []") and "." in inner),
        float(14 <= n <= 19 and passes_luhn(digits)),
        float(text.startswith(("+", "(", "00"))),
        float(n in (10, 11) and groups[-1:] != [] and len(groups[-1]) == 4 and len(groups) >= 3),
        float(set(inner) <= set("+()-. ")),
        float(not text[0].isalnum() and text[0] not in "+("),
        float(not text[-1].isalnum()),
        text.count(" ") / 2,
        float(before.endswith((":", "="))),
        float(goes_on),
    ]


class SegmentField:
    """Weights of segment features and of neighbouring types; type 0 is plain text, others follow KINDS."""

    def __init__(self):
        self.types = len(KINDS) + 1
        self.weights = np.zeros((self.types, len(_features("0", "", ""))))
        self.moves = np.zeros((self.types, self.types))

    def _scored(self, text: str, atoms: list[tuple[int, int]], i: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Segments that begin with atom ``i``: the atom after the last, features, and the score of each type."""
        start = atoms[i][0]
        before = text[max(0, start - 3) : start].rstrip()
        for j, entity in _segments_from(text, atoms, i):
            end = atoms[j - 1][1]
            x = np.array(_features(text[start:end], before, text[end : end + 6].lstrip()))
            s = self.weights @ x
            if j > i + 1:
                s[0] = -np.inf
            if not entity:
                s[1:] = -np.inf
            yield j, x, s

    def best(self, text: str, atoms: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """The best segmentation: (first atom, atom after the last, type).

        Features are computed as the search goes; of each atom only the way back is kept.
        """
        n, value = len(atoms), {0: np.full(self.types, -np.inf)}
        value[0][0] = 0
        length, source = (np.zeros((n + 1, self.types), np.uint8) for _ in range(2))
        for i in range(n):
            way = value.pop(i)[:, None] + self.moves
            origin, entered = way.argmax(axis=0), way.max(axis=0)
            for j, _, s in self._scored(text, atoms, i):
                old, new = value.setdefault(j, np.full(self.types, -np.inf)), entered + s
                better = new > old
                old[better], length[j, better], source[j, better] = new[better], j - i, origin[better]
        found, j, t = [], n, int(value[n].argmax())
        while j:
            i = j - int(length[j, t])
            found.append((i, j, t))
            j, t = i, int(source[j, t])
        return found[::-1]

    def gradient(self, text: str, atoms: list[tuple[int, int]], gold: list[tuple[int, int, int]]) -> tuple[float, np.ndarray, np.ndarray]:
        """Log likelihood of a segmentation and its gradients, by forward and backward sums over all segmentations."""
        n, segments, scores = len(atoms), {}, {}
        for i in range(n):
            for j, x, s in self._scored(text, atoms, i):
                segments[i, j], scores[i, j] = x, s
        forward, backward = (np.full((n + 1, self.types), -np.inf) for _ in range(2))
        forward[0, 0], backward[n] = 0, 0
        for i, j in sorted(scores, key=lambda s: s[1]):
            forward[j] = np.logaddexp(forward[j], np.logaddexp.reduce(forward[i][:, None] + self.moves, axis=0) + scores[i, j])
        for i, j in sorted(scores, key=lambda s: -s[0]):
            backward[i] = np.logaddexp(backward[i], np.logaddexp.reduce(self.moves + scores[i, j] + backward[j], axis=1))
        total = np.logaddexp.reduce(forward[n])
        g, moves, value, last = np.zeros_like(self.weights), np.zeros_like(self.moves), 0.0, 0
        for (i, j), x in segments.items():
            share = np.exp(forward[i][:, None] + self.moves + scores[i, j] + backward[j] - total)
            moves -= share
            g -= share.sum(axis=0)[:, None] * x
        for i, j, t in gold:
            value += scores[i, j][t] + self.moves[last, t]
            g[t] += segments[i, j]
            moves[last, t] += 1
            last = t
        return value - total, g, moves

    def fit(self, examples: list[tuple[str, list[tuple[int, int]], list[tuple[int, int, int]]]], epochs: int = 6, rate: float = 0.3, seed: int = 0) -> SegmentField:
        """Raise the likelihood of the examples by gradient steps scaled to past gradients, weights kept small."""
        rng = np.random.default_rng(seed)
        past, past_moves = np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)
        for _ in range(epochs):
            for k in rng.permutation(len(examples)):
                _, g, moves = self.gradient(*examples[k])
                g -= 1e-3 * self.weights
                past += g * g
                past_moves += moves * moves
                self.weights += rate * g / np.sqrt(past)
                self.moves += rate * moves / np.sqrt(past_moves)
        return self


def _rewritten(value: str, kind: int, rng: np.random.Generator) -> str:
    """The same datum as people write it to be read by people only."""
    digits = re.sub("[^0-9]", "", value)
    if kind == 0:
        name, _, host = value.partition("@")
        return rng.choice([f"{name} @ {host}", f"{name} at {host}", f"{name} (at) {host}", f"{name}[at]{host.replace('.', '[dot]')}", f"{name} at {host.replace('.', ' dot ')}"])
    if kind == 1:
        return rng.choice([value.replace(".", " . "), value.replace(".", "[.]"), value])
    if kind == 2:
        return rng.choice([".".join(re.findall(".{1,4}", digits)), "  ".join(re.findall(".{1,4}", digits)), value])
    local = digits[-10:]
    return rng.choice([f"({local[:3]}) {local[3:6]}-{local[6:]}", f"{local[:3]}-{local[3:6]}-{local[6:]}", f"{local[:3]}.{local[3:6]}.{local[6:]}", f"00{digits[:-10]} {local[:3]} {local[3:6]} {local[6:]}"])


def _plain_number(rng: np.random.Generator) -> str:
    """A number as plain text has it: year, date, time, amount, version, range or long count."""
    a, b, c = rng.integers(1, 13), rng.integers(1, 29), rng.integers(1900, 2100)
    return rng.choice([f"{c}", f"{c}-{a:02}-{b:02}", f"{b}.{a}.{c}", f"{a}:{b:02}", f"{b}", f"{a} of {b}", f"{a},{c}", f"{b}.{a}", f"v{a}.{b}.{a}", f"{c}-{c + 1}", f"${b}.{a:02}", f"{b}%", f"{c}{b:02}{a:02}", f"{a}/{b}/{c}"])


def _example(left: str, value: str, right: str, kind: int) -> tuple | None:
    """A training example: a datum of a kind (or plain text, kind -1) between its neighbours."""
    text = f"{left} {value} {right}".strip()
    atoms = [m.span() for m in _ATOM.finditer(text)]
    start = text.index(value) if value else 0
    inside = [i for i, (a, b) in enumerate(atoms) if kind >= 0 and a < start + len(value) and b > start]
    if not atoms or (inside and (inside[-1] + 1, True) not in _segments_from(text, atoms, inside[0])):
        return None
    gold = [(i, i + 1, 0) for i in range(len(atoms)) if i not in inside]
    return text, atoms, sorted(gold + ([(inside[0], inside[-1] + 1, kind + 1)] if inside else []))


def train(docs: DataFrame, sampled: int = 3000, examples: int = 800, seed: int = 0) -> SegmentField:
    """A field trained on the patterns' finds in at most ``sampled`` texts of least seeded hash, and on ``examples`` cases of them.

    Numbers that no pattern takes for personal data, and dates, amounts and the
    like put in the place of a find, are examples of plain text.  Texts longer
    than ``LONG`` characters are sampled in parts of that length.
    """
    rng = np.random.default_rng(seed)
    # A part's first and last word may be cut, so they are left out.
    parts = F.transform(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{LONG}}}"), F.lit(0)), lambda part: F.regexp_replace(part, r"^\S++|(?<!\S)\S++$", ""))
    texts = docs.select("doc_id", F.explode(F.when(F.length("text") > LONG, parts).otherwise(F.array("text"))).alias("text"))
    rows = least_hashed(texts.where(F.col("text").rlike("[0-9@]")), ["text"], sampled, seed)
    found: list[list[tuple]] = [[] for _ in range(len(KINDS) + 1)]
    for (text,) in rows:
        spans = pattern_spans(text)
        for start, kind, end in spans:
            left, right = text[max(0, start - 40) : start].split()[-2:], text[end : end + 40].split()[:2]
            found[kind].append((" ".join(left), text[start:end], " ".join(right)))
        for atoms in stretches(text, spans):
            at = _TRIGGER.search(text, atoms[0][0]).start()
            found[-1].append(("", text[max(atoms[0][0], at - 20) : min(atoms[-1][1], at + 80)].strip(), ""))
    cases = []
    for kind, own in enumerate(found):
        for k in rng.permutation(len(own))[: examples // len(found)]:
            left, value, right = own[k]
            if kind == len(KINDS):
                cases.append(_example(left, value, right, -1))
            else:
                # Some of them end their text.
                cases += [_example(left, value, right, kind), _example(left, _rewritten(value, kind, rng), right if rng.random() < 0.7 else "", kind)]
    around = [(left, right) for own in found[:-1] for left, _, right in own]
    for k in rng.permutation(len(around))[: examples // 2]:
        cases.append(_example(around[k][0], _plain_number(rng), around[k][1], -1))
    return SegmentField().fit([c for c in cases if c], seed=seed)


def find_spans(text: str | None, field: SegmentField) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and these with what the field adds where no pattern matched; each (start, kind, end)."""
    text = text or ""
    base = pattern_spans(text)
    added = []
    for atoms in stretches(text, base):
        for i, j, kind in field.best(text, atoms):
            start, end = atoms[i][0], atoms[j - 1][1]
            while end > start + 1 and text[end - 1] in ".,;:!?":
                end -= 1
            if kind:
                added.append((start, kind - 1, end))
    return base, sorted(base + added)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, field: SegmentField) -> DataFrame:
    """Personal data of every document.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.
    Returns ``doc_id``, the number of spans that the patterns find of each kind
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), these spans as ``base``
    and all spans as ``spans``, both as kind:start:end in code points, joined
    by commas.  Null and empty texts have none.  Repeated rows each get theirs.
    """

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"]):
                base, every = find_spans(text, field)
                kinds = [kind for _, kind, _ in base]
                rows.append((doc_id, *map(kinds.count, range(len(KINDS))), _written(base), _written(every)))
            yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"])

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string"
    return docs.select("doc_id", "text").mapInPandas(found, schema)


def mask(text: str | None, field: SegmentField) -> str | None:
    """The text with each span of personal data replaced by its kind in angle brackets."""
    if text is None:
        return None
    parts, at = [], 0
    for start, kind, end in find_spans(text, field)[1]:
        if end > at:
            parts += [text[at : max(at, start)], f"<{KINDS[kind]}>"] if start >= at else []
            at = end
    return "".join(parts) + text[at:]


def masked_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; all rows and columns stay, and null texts stay null."""
    field = train(docs)

    def masked(batches: Iterator[pd.DataFrame], field: SegmentField) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(text=[mask(t, field) for t in b["text"]])

    return docs.mapInPandas(partial(masked, field=field), docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the patterns' spans, and all spans with what the field adds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_personal_data(docs, train(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")
