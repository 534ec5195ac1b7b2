"""URL filters: wildcard rules matched against every URL at once.

All rules are packed, bit beside bit, into a few 64-bit words.  One bit stands
for how far a rule has matched; reading a character moves all bits of all rules
by one shift and two masks (Shift-And, with loops for wildcards).  The words of
many URLs advance together in numpy, so the cost of a URL grows with its length
and hardly with the number of rules.

Patterns are matched against the host and path of a URL, as ``.host/path``.
``*`` stands for any bytes but a slash, ``**`` for any bytes, ``?`` for one byte
but a slash.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import configure

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"^([^/?#]*)([^?#]*)"
SLASH = ord("/")
TOKEN = re.compile(rb"\*\*|\\.|.", re.S)
#: Bytes of URLs held side by side.
CELLS = 16 << 20

#: Pages that hold no text worth keeping: binary files, session and shop plumbing, gambling and adult hosts.
UNWANTED = ["**.exe", "**.zip", "**.apk", "**/wp-login.php", "**/cgi-bin/**", "*/cart", "*/cart/**", "*/checkout/**",
            "*.casino/**", "*.bet/**", "*.xxx/**", "*.porn/**"]


@dataclass(frozen=True)
class Rule:
    """A host and the start of a path; fits the host and its subdomains."""
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return "*." + re.sub(r"([*?\\])", r"\\\1", self.name) + "**"


@dataclass
class Automaton:
    """The masks of a list of patterns, as (byte, word) tables."""
    patterns: list[str]
    step: np.ndarray = field(init=False)
    loop: np.ndarray = field(init=False)
    start: np.ndarray = field(init=False)
    accept: list[tuple[int, np.uint64]] = field(init=False)

    def __post_init__(self):
        moves, loops, starts, ends = [], [], [], []
        every, same_part = np.ones(256, bool), np.arange(256) != SLASH
        for pattern in self.patterns:
            starts.append(len(moves))
            moves.append(np.zeros(256, bool))     # reached only from the start
            loops.append(np.zeros(256, bool))
            for token in TOKEN.findall(pattern.encode()):
                if token == b"**":
                    loops[-1] = every
                elif token == b"*":
                    loops[-1] = loops[-1] | same_part
                else:
                    moves.append(same_part if token == b"?" else np.arange(256) == token[-1])
                    loops.append(np.zeros(256, bool))
            ends.append(len(moves) - 1)
        words = -(-max(1, len(moves)) // 64)

        def packed(flags) -> np.ndarray:
            table = np.zeros((256, words * 64), bool)
            if flags:
                table[:, :len(flags)] = np.array(flags).T
            return np.packbits(table, axis=1, bitorder="little").view("<u8")

        self.step, self.loop = packed(moves), packed(loops)
        self.start = np.zeros(words, np.uint64)
        for bit in starts:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)
        self.accept = [(bit // 64, np.uint64(1 << bit % 64)) for bit in ends]

    def matches(self, urls: list[bytes]) -> np.ndarray:
        """Which patterns (columns) match each URL (rows) as a whole."""
        out = np.zeros((len(urls), len(self.patterns)), bool)
        order = sorted(range(len(urls)), key=lambda i: -len(urls[i]))
        while order:
            # Long URLs run in small groups, so that memory stays bounded.
            n = max(1, CELLS // max(1, len(urls[order[0]])))
            group, order = order[:n], order[n:]
            out[group] = self._advance([urls[i] for i in group])
        return out

    def _advance(self, urls: list[bytes]) -> np.ndarray:
        """``matches`` for URLs sorted from long to short."""
        lengths = np.array([len(u) for u in urls])
        longest = int(lengths[0])
        data = np.frombuffer(b"".join(u.ljust(longest, b"\0") for u in urls), np.uint8).reshape(len(urls), longest)
        state = np.tile(self.start, (len(urls), 1))
        running = np.searchsorted(-lengths, -np.arange(longest), side="left")
        for column, n in zip(data.T, running.tolist()):
            now, byte = state[:n], column[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.step[byte]) | (now & self.loop[byte])
        return np.stack([(state[:, word] & bit) != 0 for word, bit in self.accept], axis=1) if self.accept else np.zeros(
            (len(urls), 0), bool)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    return (F.translate(F.regexp_extract(rest, PARTS, 1), UPPER, LOWER), F.regexp_extract(rest, PARTS, 2))


def judge(pages: DataFrame, rules: list[Rule], unwanted: list[str] = UNWANTED, url: str = "url") -> DataFrame:
    """The pages with host, path, rule and verdict (``allow`` or ``block``).

    The longest rule that fits decides (the first of equally long ones).  A page
    that fits none has a null rule and is blocked if an ``unwanted`` pattern
    matches it.  A null URL, or one without ``://``, has an empty host and path,
    fits nothing and is allowed.  All rows and columns stay; input columns named
    like an added one are replaced.
    """
    configure(pages.sparkSession)
    rules = sorted(rules, key=lambda r: -len(r.name))
    automaton = Automaton([r.pattern for r in rules] + list(unwanted))

    @F.pandas_udf("rule string, verdict string")
    def verdicts(targets: pd.Series) -> pd.DataFrame:
        fits = automaton.matches([t.encode("utf-8", "surrogatepass") for t in targets])
        ruled, first = fits[:, :len(rules)].any(1), fits.argmax(1) if fits.shape[1] else np.zeros(len(fits), int)
        return pd.DataFrame({
            "rule": [rules[i].name if r else None for r, i in zip(ruled, first)],
            "verdict": [rules[i].verdict if r else "block" if f else "allow"
                        for r, i, f in zip(ruled, first, fits.any(1))]})

    added = ["host", "path", "rule", "verdict"]
    host, path = host_and_path(F.col(url))
    kept = [c for c in pages.columns if c.lower() not in added]
    parts = pages.select(*kept, host.alias("host"), path.alias("path"))
    return (parts.withColumn("_found", verdicts(F.concat(F.lit("."), "host", "path")))
            .select(*kept, "host", "path", "_found.rule", "_found.verdict"))
