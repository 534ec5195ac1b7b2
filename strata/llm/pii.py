"""Personal data in documents: strict forms, and what a trained model adds.

E-mail addresses, IP addresses, payment cards and international phone numbers in
their strict forms are found by pattern.  People also write them otherwise: a
phone number without its plus sign, an address with ``(at)``.  A semi-Markov
conditional random field finds those.  It scores whole spans, by how many digits
they hold, how these are grouped and what stands around them, and a dynamic
program over spans of bounded length chooses boundaries and types together.
Strict finds are fixed segments of the same program.

The model is trained here, by maximum likelihood on made-up lines.  Positions
count code points from 0; ends are exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import configure

KINDS = ["email", "ip", "card", "phone"]
LONGEST = 24          # tokens of a span; a written-out "(at)" or "(dot)" is one
MARGIN = 3.0          # how much likelier than plain text a span must be (natural logarithm)

# Possessive repeats and the look-behind keep long runs linear; they change no match.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str):
    """Leftmost, non-overlapping addresses, found from their at signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        elif start < at:
            done = max(done, at)
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all strict forms, by start and then in the order of ``KINDS``."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text)
              if 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits)]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return [(a, b, KINDS[k]) for a, k, b in sorted(found)]


# --- The model -----------------------------------------------------------------------------------

#: Stretches worth segmenting: seven digits or more with little between them, as in "555-1234" or
#: "(555) - 123 - 4567", and what surrounds an at sign.
NUMBER = re.compile(r"[+(]?[0-9](?:(?:[ ().\-/:,]{0,2}|\)? [.\-/:,] \(?)[0-9]){6,}")
AT = re.compile(r"@|\(at\)|\[at\]")
TOKEN = re.compile(r"\s*+[(\[](?:at|dot)[)\]]\s*+|[0-9]+|[^\W\d_]+|\s+|.", re.S)
#: The parts of an address after an at sign, and those before it read backwards; no more than a span can hold.
AFTER_AT = re.compile(r"\s*+(?:[^\W\d_]++|[0-9]++|[._%%+-]|\s*+[(\[]dot[)\]]\s*+){0,%d}" % LONGEST)
BEFORE_AT = re.compile(r"\s*+(?:[^\W\d_]++|[0-9]++|[._%%+-]|\s*+[)\]]tod[(\[]\s*+){0,%d}" % LONGEST)
#: What shows that an address goes on beyond a span.
GOES_ON = re.compile(r"\s?(?:@|[(\[](?:at|dot)[)\]])|\.[^\W_]")
CAME_FROM = re.compile(r"(?:@|[(\[](?:at|dot)[)\]])\s?$|[^\W_]\.$")
CUES = {"email": ("mail", "email", "contact", "write"), "ip": ("ip", "host", "server", "address"),
        "card": ("card", "visa", "mastercard", "amex", "credit"),
        "phone": ("tel", "phone", "call", "mobile", "fax", "telefon", "teléfono")}
AROUND = 24           # characters of context on either side of a spot


def _bucket(name: str, n: int, most: int) -> str:
    return f"{name}{min(n, most)}"


def span_features(text: str, start: int, end: int) -> list[str]:
    """What a whole span looks like, and what touches it."""
    span = text[start:end]
    digits = _digits(span)
    groups = [len(g) for g in re.findall("[0-9]+", span)]
    out = ["any", _bucket("digits", len(digits), 20), _bucket("groups", len(groups), 7),
           _bucket("longest", max(groups, default=0), 12), _bucket("shortest", min(groups, default=0), 5)]
    out += [f"has{c}" for c in "+(.-/:, @" if c in span]
    out += [f"starts{span[0] if not span[0].isalnum() else 'a'}"]
    if re.search(r"[^\W\d_]", span):
        out.append("letters")
        if "@" in span or re.search(r"[(\[]at[)\]]", span):
            out.append("at")
            out.append("dots" if "." in span or "dot" in span else "no dots")
            out += ["words apart"] * bool(re.search(r"\w\s+\w", span))
    if 12 <= len(digits) <= 19:
        out.append("luhn" if luhn(digits) else "no luhn")
    if len(groups) == 4 and span.count(".") == 3:
        out.append("quad")
    if re.fullmatch(r"(19|20)\d\d[-/.]\d\d?[-/.]\d\d?.*|\d\d?[-/.]\d\d?[-/.](19|20)\d\d.*", span, re.S):
        out.append("date")
    before, after = text[max(0, start - 1):start], text[end:end + 1]
    out += ["joined before"] * (before.isalnum() or before in tuple("+@._%-(/$€£#")) * bool(before)
    out += ["joined after"] * (after.isalnum() or after in tuple("@_%)/")) * bool(after)
    out += ["goes on"] * bool(GOES_ON.match(text, end)) + ["came from"] * bool(CAME_FROM.search(text[max(0, start - 6):start]))
    words = re.findall(r"[^\W\d_]+", text[max(0, start - AROUND):start].lower())[-2:]
    return out + [f"cue {kind}" for kind, cues in CUES.items() if any(w in cues for w in words)]


@dataclass
class Lattice:
    """The candidate spans of a text over its tokens: where they start and end, and their features."""
    edges: list[int]
    spans: list[tuple[int, int]]
    features: list[list[str]]


def lattice(text: str) -> Lattice:
    tokens = [(m.start(), m.end()) for m in TOKEN.finditer(text)]
    edges = [a for a, _ in tokens] + [len(text)]
    spans = []
    for i, (a, _) in enumerate(tokens):
        if text[a].isalnum() or text[a] in "+(":
            for j in range(i + 1, min(len(tokens), i + LONGEST) + 1):
                if text[edges[j] - 1].isalnum() and (edges[j] - a >= 7):
                    spans.append((i, j))
    return Lattice(edges, spans, [span_features(text, edges[i], edges[j]) for i, j in spans])


@dataclass
class SpanModel:
    """A weight for each feature and kind; a plain token scores zero."""
    weights: dict[str, np.ndarray]

    def scores(self, lat: Lattice) -> np.ndarray:
        none = np.zeros(len(KINDS))
        return np.array([sum((self.weights.get(f, none) for f in fs), none) for fs in lat.features]).reshape(-1, len(KINDS))

    def best(self, text: str, fixed: list[tuple[int, int]] = ()) -> list[tuple[int, int, str]]:
        """The likeliest segmentation of a text into spans and plain tokens.

        No span may touch a ``fixed`` one, which has been decided before.
        """
        lat = lattice(text)
        scores = self.scores(lat) - MARGIN
        ending: dict[int, list[int]] = {}
        for s, (i, j) in enumerate(lat.spans):
            if scores[s].max() > 0 and not any(a < lat.edges[j] and lat.edges[i] < b for a, b in fixed):
                ending.setdefault(j, []).append(s)
        worth, back = [0.0], [None]
        for j in range(1, len(lat.edges)):
            worth.append(worth[-1])
            back.append(None)
            for s in ending.get(j, ()):
                if (total := worth[lat.spans[s][0]] + scores[s].max()) > worth[j]:
                    worth[j], back[j] = total, s
        out, j = [], len(lat.edges) - 1
        while j > 0:
            if back[j] is None:
                j -= 1
            else:
                i = lat.spans[back[j]][0]
                out.append((lat.edges[i], lat.edges[j], KINDS[int(scores[back[j]].argmax())]))
                j = i
        return out[::-1]


def made_up_line(rng: np.random.Generator) -> tuple[str, list[tuple[int, int, str]]]:
    """A line with invented data in loose forms, or with numbers that are no personal data."""
    def digits(n):
        return "".join(map(str, rng.integers(0, 10, n)))

    def word():
        return "".join(rng.choice(list("aeiounrstlmd"), rng.integers(2, 8)))

    def card():
        body = digits(15)
        number = next(body + str(c) for c in range(10) if luhn(body + str(c)))
        return rng.choice([" ", "-", ".", ""]).join(number[i:i + 4] for i in range(0, 16, 4))

    def phone():
        a, b, c = digits(3), digits(3), digits(4)
        return rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a} {b} {c}", f"{a}.{b}.{c}", f"{a} - {b} - {c}",
                           f"({a}) - {b} - {c}", f"+1 ({a}) {b}-{c}", f"+49 {a} {b}{c}", f"0{a}/{b}{c}"])

    def email():
        at, dot = rng.choice([["@", "."], [" (at) ", " (dot) "], ["[at]", "[dot]"], [" @ ", "."]])
        name = word() + rng.choice(["", "", f".{word()}", f"{dot}{word()}"])
        hosts = dot.join(word() for _ in range(rng.choice([1, 1, 2, 3])))
        return f"{name}{at}{hosts}{dot}{rng.choice(['com', 'org', 'net', 'de'])}"

    def ip():
        return ".".join(str(x) for x in rng.integers(10, 256, 4))

    def other():
        y, m, d = rng.integers(1950, 2040), rng.integers(1, 13), rng.integers(1, 29)
        return rng.choice([f"{y}-{m:02}-{d:02}", f"{d:02}/{m:02}/{y}", f"{y}-{m:02}-{d:02} {m:02}:{d:02}", digits(7), digits(9), digits(10),
                           digits(13), digits(16), digits(24), f"{rng.integers(1, 99)},{digits(3)},{digits(3)}", f"{digits(4)} {digits(4)}",
                           f"3.{digits(10)}", f"{y}, {y}, {y}", f"{d} {m} {digits(2)} {digits(2)} {digits(3)} {digits(2)}",
                           f"{digits(3)}-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}", f"{y}-{y + 1}",
                           f"{y} - {y + 1}", f"{d:02} - {m:02} - {y}", f"{y} - {m:02} - {d:02}"])

    make = {"email": email, "ip": ip, "card": card, "phone": phone}
    text, spans = word(), []
    for _ in range(rng.integers(1, 3)):
        kind = rng.choice([*KINDS, "other", "other", "other"])
        text += " " + (rng.choice(CUES[kind]) + rng.choice([" ", ": "]) if kind in CUES and rng.random() < 0.3 else word() + " ")
        value = str(make.get(kind, other)())
        if kind in CUES:
            spans.append((len(text), len(text) + len(value), str(kind)))
        text += value + rng.choice([" ", ". ", ", "]) + word()
    return text, spans


def train(lines: int = 700, passes: int = 8, seed: int = 0) -> SpanModel:
    """Maximise the likelihood of the right segmentation of made-up lines."""
    rng = np.random.default_rng(seed)
    examples = []
    for _ in range(lines):
        text, spans = made_up_line(rng)
        lat = lattice(text)
        at = {(lat.edges[i], lat.edges[j]): s for s, (i, j) in enumerate(lat.spans)}
        truth = np.zeros((len(lat.spans), len(KINDS)))
        for a, b, kind in spans:
            if (a, b) in at:
                truth[at[a, b], KINDS.index(kind)] = 1
        examples.append((lat, truth))
    names = {f: i for i, f in enumerate(sorted({f for lat, _ in examples for fs in lat.features for f in fs}))}
    tables = []
    for lat, truth in examples:
        table = np.zeros((len(lat.spans), len(names)))
        for s, fs in enumerate(lat.features):
            table[s, [names[f] for f in fs]] = 1
        tables.append((lat, table, truth))
    weights, squares = np.zeros((len(names), len(KINDS))), np.full((len(names), len(KINDS)), 1e-6)
    for _ in range(passes):
        for e in rng.permutation(len(tables)):
            lat, table, truth = tables[e]
            if not lat.spans:
                continue
            gradient = table.T @ (truth - _marginals(lat, table @ weights)) - 1e-4 * weights
            squares += gradient**2
            weights += 0.3 * gradient / np.sqrt(squares)
    return SpanModel({f: weights[i] for f, i in names.items()})


def _marginals(lat: Lattice, scores: np.ndarray) -> np.ndarray:
    """The probability of each span and kind, over all segmentations (forward and backward sums)."""
    n = len(lat.edges) - 1
    total = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0
    ending, starting = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
    for s, (i, j) in enumerate(lat.spans):
        ending[j].append(s)
        starting[i].append(s)
    for j in range(1, n + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[lat.spans[s][0]] + total[s] for s in ending[j])])
    for i in range(n - 1, -1, -1):
        behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[lat.spans[s][1]] + total[s] for s in starting[i])])
    around = np.array([ahead[i] + behind[j] for i, j in lat.spans]) - ahead[n]
    return np.exp(scores + around[:, None])


def loose_spans(text: str, strict: list[tuple[int, int, str]], model: SpanModel) -> list[tuple[int, int, str]]:
    """What the model adds to the strict finds, which stay as they are."""
    fixed = [(a, b) for a, b, _ in strict]
    spots = [(*m.span(), False) for m in NUMBER.finditer(text)] + [(*m.span(), True) for m in AT.finditer(text)]
    out, done, first, last_at = [], 0, 0, 0
    for start, end, is_at in sorted(spots):
        left, right = start, end
        if is_at:
            left -= BEFORE_AT.match(text[last_at:start][::-1]).end()
            right, last_at = AFTER_AT.match(text, end).end(), end
        a, b = max(done, left - AROUND), min(len(text), right + AROUND)
        while first < len(fixed) and fixed[first][1] <= a:
            first += 1
        near = []
        at = first
        while at < len(fixed) and fixed[at][0] < b:
            near.append((fixed[at][0] - a, fixed[at][1] - a))
            at += 1
        if start < done or any(s <= start - a and end - a <= e for s, e in near):
            continue
        for s, e, kind in model.best(text[a:b], near):
            if a + s < end and start < a + e:
                out.append((a + s, a + e, f"{kind}_like"))
                done = a + e
    return out


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """The documents with ``personal``: an array of (kind, start, end), by start and then by kind.

    Strict forms have the kinds of ``KINDS``; what the model adds ends in
    ``_like`` and overlaps none of them.  A null text has none.  All rows and
    columns stay; an input column ``personal`` is replaced.
    """
    configure(docs.sparkSession)
    order = {k: i for i, k in enumerate([*KINDS, *(f"{k}_like" for k in KINDS)])}

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            strict = strict_spans(t or "")
            found = sorted(strict + loose_spans(t or "", strict, model), key=lambda s: (s[0], order[s[2]]))
            out.append([{"kind": k, "start": a, "end": b} for a, b, k in found])
        return pd.Series(out)

    return docs.select(*[c for c in docs.columns if c.lower() != "personal"], spans(text).alias("personal"))
