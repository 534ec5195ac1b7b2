"""Secrets in documents: known forms, and strings too random to be language.

Three known forms come first: values assigned to a password or token, access key
ids, and long hexadecimal strings.  Other long strings of letters or digits are
then judged by a battery of randomness tests.  Each string's encoding is inferred
from its characters.  Within that alphabet, a chi-squared test asks whether all
characters are equally common, a frequency test whether its two halves are, a
runs test whether high and low ones alternate as by chance, and a serial test
whether neighbours are unrelated.  Strings of letters or digits alone are judged
like others.

A key often follows a variable name or a path without a blank, as in ``KEY=...``.
The words in front would make the whole look like language, so the parts between
such joints are judged as well, each as a string of its own.

Words and identifiers fail these tests, keys pass.  How small a p-value tells a
word depends on how many strings are tested, so the limits come from a
false-discovery procedure over the whole corpus, for each encoding and length
band, as longer strings can be told apart more surely.

Everything runs in Spark's own functions.  Positions count code points from 0;
ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import configure

#: kind: (pattern, group whose length counts, its least length); listed in the order that breaks ties.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CANDIDATE = r"(?<![\x01A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+(?!\x01)"
#: Parts of a candidate that may be a key behind a name or a path: between equals signs (padding stays with
#: the part before it), between slashes too, and runs of letters and digits alone.
PARTS = [rf"(?<![\x01{own}])[{own}]{{20,}}+(?:=++(?![\x01A-Za-z0-9+/_-]))?(?!\x01)"
         for own in ("A-Za-z0-9+/_-", "A-Za-z0-9+_-", "A-Za-z0-9")]
#: Letters from common to rare in European languages, so that words keep to one end of an alphabet.
LETTERS = "etaoinsrhlducmpgbfvkwyzjxq"
#: Encodings from the narrowest alphabet to the widest; the first that holds all characters is inferred.
#: Small and capital letters stand at opposite ends, as identifiers mostly keep to one of them.
ALPHABETS = {"digits": "0123456789", "hex": "0123456789abcdef", "HEX": "0123456789ABCDEF",
             "lower": LETTERS, "upper": LETTERS.upper(), "base32": LETTERS.upper() + "234567",
             "base36": LETTERS + "0123456789", "letters": LETTERS + LETTERS.upper(),
             "base62": LETTERS + "0123456789" + LETTERS.upper(),
             "base64": LETTERS + "0123456789+/" + LETTERS.upper(), "base64url": LETTERS + "0123456789_" + LETTERS.upper() + "-",
             "mixed": LETTERS + "0123456789+/_=-" + LETTERS.upper()}
#: Stands for known secrets while the rest of a text is searched; no string may touch it.
MASK = "\x01"
SPAN = "array<struct<start:int,end:int>>"


#: An aggregate's state collects spans in parts, as appending to one long array would copy it every time.
COLLECT = f"'part', CAST(array() AS {SPAN}), 'done', CAST(array() AS array<{SPAN}>)"
COLLECTED = "flatten(array_append(a.done, a.part))"
WITH_TOKEN = "(s, t) -> named_struct('start', s.start, 'end', s.end, 'token', t)"


def _collect(wanted: str, start: str, end: str) -> str:
    """The two fields of COLLECT in the next state ``a``, with one more span if it is wanted."""
    span = f"named_struct('start', {start}, 'end', {end})"
    return (f"'part', CASE WHEN NOT ({wanted}) THEN a.part WHEN size(a.part) = 128 THEN array({span}) ELSE array_append(a.part, {span}) END, "
            f"'done', CASE WHEN ({wanted}) AND size(a.part) = 128 THEN array_append(a.done, a.part) ELSE a.done END")


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def with_spans(rows: DataFrame, text: str, name: str, pattern: str, group: int = 0, least: int = 1,
               tokens: bool = False) -> DataFrame:
    """Add an array of the (start, end) of all matches whose group has at least ``least`` characters.

    With ``tokens``, each span also carries its string, and no match may be too short:
    to cut strings out of a text by position would walk the text once for each.

    The text between the matches, split by the same pattern, gives their
    positions.  It is only taken where something matches.
    """
    regex, none = F.lit(pattern), F.array().cast("array<int>")

    def lengths(strings: Column) -> Column:
        return F.when(F.size("_found") > 0, F.transform(strings, F.char_length)).otherwise(none)

    counts = f"coalesce(x._counted >= {least}, false)"
    spans = f"""aggregate(arrays_zip(_gap, _own, _counted), named_struct('at', 0, {COLLECT}),
        (a, x) -> named_struct('at', a.at + x._gap + coalesce(x._own, 0),
                               {_collect(counts, "a.at + x._gap", "a.at + x._gap + x._own")}),
        a -> {COLLECTED})"""
    return (rows.withColumn("_found", F.regexp_extract_all(text, regex, F.lit(0)))
            .withColumns({"_gap": lengths(F.split(text, pattern)), "_own": lengths(F.col("_found")),
                          "_counted": lengths(F.regexp_extract_all(text, regex, F.lit(group)))})
            .withColumn(name, F.expr(f"zip_with({spans}, _found, {WITH_TOKEN})" if tokens else spans))
            .drop("_found", "_gap", "_own", "_counted"))


def with_mask(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the text with a mask of equal length in place of every known secret."""
    rows = rows.withColumn(name, F.col(text))
    for pattern, group, least in FORMS.values():
        regex = F.lit(pattern)
        pieces = F.arrays_zip(F.split(name, pattern).alias("gap"), F.regexp_extract_all(name, regex, F.lit(0)).alias("own"),
                              F.regexp_extract_all(name, regex, F.lit(group)).alias("counted"))
        masked = F.transform(pieces, lambda x: F.concat(x["gap"], F.coalesce(F.when(
            F.char_length(x["counted"]) >= least, F.repeat(F.lit(MASK), F.char_length(x["own"]))).otherwise(x["own"]), F.lit(""))))
        rows = rows.withColumn(name, F.when(F.regexp_like(name, regex), F.array_join(masked, "")).otherwise(F.col(name)))
    return rows


def with_candidates(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add an array of the spans to judge with their strings, each once: all candidates and their parts, by start and end."""
    rows = with_spans(rows, text, name, CANDIDATE, tokens=True)
    # Parts lie within candidates, so most texts need no further search.
    rows = rows.withColumn("_joined", F.when(F.size(name) > 0, F.col(text)).otherwise(""))
    parts = [f"_part{i}" for i in range(len(PARTS))]
    for part, pattern in zip(parts, PARTS):
        rows = with_spans(rows, "_joined", part, pattern, tokens=True)
    return (rows.withColumn("_spans", F.sort_array(F.concat(name, *parts)))
            .withColumn(name, F.expr("filter(_spans, (s, i) -> NOT s <=> get(_spans, i - 1))"))
            .drop("_joined", "_spans", *parts))


def outermost(spans: str) -> Column:
    """The spans that lie in no other; of any two spans, one holds the other or they are apart."""
    return F.expr(f"""aggregate(
        array_sort({spans}, (a, b) -> CASE WHEN a.start <> b.start THEN a.start - b.start ELSE b.end - a.end END),
        named_struct('at', 0, {COLLECT}),
        (a, s) -> named_struct('at', greatest(a.at, s.end), {_collect("s.start >= a.at", "s.start", "s.end")}),
        a -> {COLLECTED})""")


def _tail(z: str) -> str:
    """The chance that a standard normal value exceeds z >= 0, to about seven digits."""
    t = f"(1 / (1 + 0.2316419 * {z}))"
    return (f"(exp(-{z} * {z} / 2) / sqrt(2 * pi()) * {t} * (0.319381530 + {t} * (-0.356563782 + {t} * "
            f"(1.781477937 + {t} * (-1.821255978 + {t} * 1.330274429)))))")


def with_randomness(rows: DataFrame, spans: str) -> DataFrame:
    """Judge the given spans by their strings: start, end, encoding, length band and the tests' p-value."""
    encoding = "CASE " + " ".join(f"WHEN s.token RLIKE '^[{chars}]+$' THEN '{kind}'" for kind, chars in ALPHABETS.items()
                                  if kind != "mixed") + " ELSE 'mixed' END"
    alphabet = "CASE s.encoding " + " ".join(f"WHEN '{k}' THEN '{a}'" for k, a in ALPHABETS.items()) + " END"
    steps = [
        # The strings without padding, and their inferred encoding.
        f"transform({spans}, s -> named_struct('start', s.start, 'end', s.end, "
        "'token', CASE WHEN s.token RLIKE '[^=].*[^=]' THEN rtrim('=', s.token) ELSE s.token END))",
        f"transform({spans}, s -> named_struct('start', s.start, 'end', s.end, 'token', s.token, 'encoding', {encoding}))",
        f"transform({spans}, s -> named_struct('start', s.start, 'end', s.end, 'token', s.token, 'encoding', s.encoding, "
        f"'alphabet', {alphabet}))",
        # Each character's place in the alphabet, and how often each character of the alphabet occurs.
        f"transform({spans}, s -> named_struct('start', s.start, 'end', s.end, 'encoding', s.encoding, "
        "'n', double(length(s.token)), 'k', double(length(s.alphabet)), "
        "'codes', transform(split(s.token, ''), c -> double(instr(s.alphabet, c))), "
        "'squares', aggregate(transform(split(s.alphabet, ''), c -> double(length(s.token) - length(replace(s.token, c, '')))), "
        "0D, (a, x) -> a + x * x)))",
        # Centred on the alphabet's middle, as random codes would be.
        f"transform({spans}, s -> named_struct('start', s.start, 'end', s.end, 'encoding', s.encoding, 'n', s.n, 'k', s.k, "
        "'squares', s.squares, 'codes', transform(s.codes, c -> c - (s.k + 1) / 2)))",
        f"transform({spans}, s -> named_struct('start', s.start, 'end', s.end, 'encoding', s.encoding, 'n', s.n, "
        "'uniform', greatest(0D, (s.k / s.n * s.squares - s.n - (s.k - 1)) / sqrt(2 * (s.k - 1) * (s.n - 1) / s.n)), "
        "'halves', abs(aggregate(s.codes, 0D, (a, x) -> a + sign(x))) / sqrt(s.n), "
        "'runs', abs(aggregate(zip_with(s.codes, slice(s.codes, 2, greatest(0, size(s.codes) - 1)), "
        "(a, b) -> CASE WHEN b IS NULL THEN 0D WHEN (a > 0) <> (b > 0) THEN 0.5D ELSE -0.5D END), 0D, (a, x) -> a + x)) "
        "/ (sqrt(s.n - 1) / 2), "
        "'serial', abs(aggregate(zip_with(s.codes, slice(s.codes, 2, greatest(0, size(s.codes) - 1)), "
        "(a, b) -> coalesce(a * b, 0D)), 0D, (a, x) -> a + x)) / (sqrt(s.n - 1) * (s.k * s.k - 1) / 12)))",
        # The least of the four p-values, corrected for taking the least of four.
        f"transform({spans}, s -> named_struct('start', s.start, 'end', s.end, 'encoding', s.encoding, "
        "'band', int(log2(s.n)), 'p', least(1D, 4 * least("
        f"{_tail('s.uniform')}, 2 * {_tail('s.halves')}, 2 * {_tail('s.runs')}, 2 * {_tail('s.serial')}))))",
    ]
    for step in steps:
        rows = rows.withColumn(spans, F.expr(step))
    return rows


def randomness_limits(docs: DataFrame, text: str = "text", false_share: float = 0.1) -> dict[tuple[str, int], float]:
    """For each encoding and length band, the p-value up to which a string counts as language.

    The Benjamini-Hochberg procedure on p-values in bins of a tenth of their
    logarithm: of the strings set aside as language, an expected share of
    ``false_share`` at most is random.  Known secrets take no part.  Only the limits reach the driver.
    """
    # The outer form keeps Spark from matching every text twice, to filter and to explode.
    masked = with_mask(docs.select(F.col(text).alias("_text")), "_text", "_masked")
    tokens = masked.select(F.explode_outer(F.regexp_extract_all("_masked", F.lit(CANDIDATE), F.lit(0))).alias("token"))
    tested = with_randomness(with_candidates(tokens.where("token IS NOT NULL"), "token", "spans"), "spans")
    strings = tested.select(F.explode_outer("spans").alias("s")).where("s IS NOT NULL").select(
        "s.encoding", "s.band", F.ceil(F.log10(F.greatest("s.p", F.lit(1e-30))) * 10).alias("bin"))
    counted = strings.groupBy("encoding", "band", "bin").agg(F.count("*").alias("n"))
    ranked = counted.selectExpr("*", "sum(n) OVER (PARTITION BY encoding, band ORDER BY bin) AS up_to",
                                "sum(n) OVER (PARTITION BY encoding, band) AS total")
    limits = ranked.where(F.pow(F.lit(10.0), F.col("bin") / 10) <= false_share * F.col("up_to") / F.col("total"))
    return {(r.encoding, r.band): r.limit for r in limits.groupBy("encoding", "band").agg(
        F.pow(F.lit(10.0), F.max("bin") / 10).alias("limit")).collect()}


def find_secrets(docs: DataFrame, text: str = "text", least_p: float = 0.05) -> DataFrame:
    """The documents with ``secrets``: an array of (kind, start, end), by start and then by kind.

    Kinds are ``assign``, ``access``, ``hex`` and, for strings that pass as
    random and touch no other secret, ``random``.  Such a string needs a p-value
    above its group's limit and of at least ``least_p``; of a string and its parts,
    the longest that passes is taken.  A null text has no
    secrets.  All rows and columns stay; an input column ``secrets`` is replaced.
    """
    configure(docs.sparkSession)
    limits = randomness_limits(docs, text)
    limit = F.lit(0.0)
    kept = [c for c in docs.columns if c.lower() != "secrets"]
    rows = docs.select(F.struct(*kept).alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    for kind, (pattern, group, least) in FORMS.items():
        rows = with_spans(rows, "_text", kind, pattern, group, least)
    # Strings are only sought outside the known secrets, so none has to be held against all of these.
    rows = with_candidates(with_mask(rows, "_text", "_masked"), "_masked", "_candidates")
    rows = with_randomness(rows, "_candidates")

    def is_random(s: Column) -> Column:
        bar = limit
        for (encoding, band), p in limits.items():
            bar = F.when((s["encoding"] == encoding) & (s["band"] == band), p).otherwise(bar)
        return (s["p"] > bar) & (s["p"] >= least_p)

    rows = rows.withColumn("_passed", F.filter("_candidates", is_random)).withColumn("random", outermost("_passed"))
    order = {kind: i for i, kind in enumerate([*FORMS, "random"])}

    def labelled(kind: str, i: int) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("order"), s["end"].alias("end"),
                                                    F.lit(kind).alias("kind")))

    spans = F.sort_array(F.concat(*[labelled(kind, i) for kind, i in order.items()]))
    return rows.withColumn("_all", spans).select("_row.*", F.transform("_all", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))


def redact(text: str, spans: str, mark: str = "[SECRET]") -> Column:
    """The text with each span, or overlapping row of spans, replaced by ``mark``."""
    # The parts to keep are listed first and joined once.
    return F.expr(f"""array_join(transform(aggregate({spans}, named_struct('at', 0, {COLLECT}), (a, s) -> named_struct(
        'at', greatest(a.at, s.end), {_collect("s.start >= a.at", "a.at", "s.start")}),
        a -> array_append({COLLECTED}, named_struct('start', a.at, 'end', length({text})))),
        k -> substring({text}, k.start + 1, k.end - k.start)), {_literal(mark)})""")
