"""Language identification with a small recurrent network over bytes.

A gated recurrent network reads the bytes of a text from both ends, so that it
can label every position from what stands before and after it.  A document's
probabilities are the mean over all its positions.  The network is trained here,
in numpy, by backpropagation through time on a bounded sample of labelled texts.

Gates and states are piecewise linear (clipped), which costs a fraction of the
usual exponentials.  Texts are read whole, in windows of ``WINDOW`` bytes that
run side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import configure

WINDOW, SIDE_BY_SIDE = 256, 2048
#: Letters alone: numerals such as a half or a Roman eight are none.
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def _new_direction(rng: np.random.Generator, hidden: int) -> dict[str, np.ndarray]:
    """Weights of one direction: bytes and states into update gate, reset gate and candidate."""
    byte = rng.normal(0, 0.1, (3 * hidden, 256)).astype("f4")
    byte[:2 * hidden] += 0.5
    return {"byte": byte, "gates": rng.normal(0, 0.1, (2 * hidden, hidden)).astype("f4"),
            "state": rng.normal(0, 0.3, (hidden, hidden)).astype("f4")}


def _run(weights: dict, bytes_: np.ndarray, valid: np.ndarray | None, keep: list | None = None) -> Iterator[np.ndarray]:
    """The state after each of the (time, window) bytes; ``valid`` clears it where a window has none."""
    hidden = len(weights["state"])
    h = np.zeros((hidden, bytes_.shape[1]), "f4")
    for t, column in enumerate(bytes_):
        into = np.take(weights["byte"], column, axis=1, mode="clip")
        gates = weights["gates"] @ h
        gates += into[:2 * hidden]
        np.clip(gates, 0, 1, out=gates)
        update, reset = gates[:hidden], gates[hidden:]
        candidate = weights["state"] @ (reset * h)
        candidate += into[2 * hidden:]
        np.clip(candidate, -1, 1, out=candidate)
        if keep is not None:
            keep.append((h, update, reset, candidate))
        h = h + update * (candidate - h)
        if valid is not None:
            h *= valid[t]
        yield h


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-2, keepdims=True))
    return scores / scores.sum(-2, keepdims=True)


@dataclass
class Network:
    languages: list[str]
    forward: dict[str, np.ndarray]
    backward: dict[str, np.ndarray]
    head: dict[str, np.ndarray]

    def positions(self, bytes_: np.ndarray, valid: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """(time, language probabilities of each window at that time), from the last time to the first."""
        ahead = np.stack([self.head["forward"] @ h for h in _run(self.forward, bytes_, valid)])
        back = _run(self.backward, bytes_[::-1], None if valid is None else valid[::-1])
        for t, h in zip(range(len(bytes_) - 1, -1, -1), back):
            yield t, _softmax(ahead[t] + self.head["backward"] @ h + self.head["bias"])

    def label_positions(self, text: str) -> list[str]:
        """The language of every byte of a text, read as one window."""
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)[:, None]
        labels = {t: self.languages[int(p[:, 0].argmax())] for t, p in self.positions(data)}
        return [labels[t] for t in range(len(data))]

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean language probabilities over all positions of each text (rows)."""
        sizes = np.array([len(t) for t in texts], np.int64)
        windows = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), windows)
        lengths = np.full(owner.size, WINDOW)
        last = np.cumsum(windows)[windows > 0] - 1
        lengths[last] = (sizes[windows > 0] - 1) % WINDOW + 1
        data = np.frombuffer(b"".join(t.ljust(-(-len(t) // WINDOW) * WINDOW, b"\0") for t in texts), np.uint8).reshape(-1, WINDOW)
        total = np.zeros((len(texts), len(self.languages)))
        order = np.argsort(-lengths, kind="stable")
        for at in range(0, order.size, SIDE_BY_SIDE):
            some = order[at:at + SIDE_BY_SIDE]
            longest, shortest = lengths[some[0]], lengths[some[-1]]
            valid = None if shortest == longest else (
                np.arange(longest)[:, None] < lengths[some][None, :]).astype("f4")
            found = np.zeros((len(self.languages), some.size), "f4")
            for t, p in self.positions(np.ascontiguousarray(data[some, :longest].T), valid):
                found += p if valid is None else p * valid[t]
            np.add.at(total, owner[some], found.T)
        return total / np.maximum(sizes, 1)[:, None]


def _gradients(weights: dict, bytes_: np.ndarray, kept: list, into: np.ndarray) -> dict[str, np.ndarray]:
    """Backpropagation through time; ``into`` holds the loss's gradient at each state."""
    hidden = len(weights["state"])
    out = {"gates": np.zeros_like(weights["gates"]), "state": np.zeros_like(weights["state"])}
    by_byte = np.empty((len(kept), 3 * hidden, bytes_.shape[1]), "f4")
    carried = np.zeros_like(into[0])
    for t in range(len(kept) - 1, -1, -1):
        h, update, reset, candidate = kept[t]
        d = into[t] + carried
        d_candidate = d * update * (np.abs(candidate) < 1)
        d_inner = weights["state"].T @ d_candidate
        d_gates = np.concatenate((d * (candidate - h) * ((update > 0) & (update < 1)),
                                  d_inner * h * ((reset > 0) & (reset < 1))))
        out["state"] += d_candidate @ (reset * h).T
        out["gates"] += d_gates @ h.T
        by_byte[t, :2 * hidden], by_byte[t, 2 * hidden:] = d_gates, d_candidate
        carried = d * (1 - update) + d_inner * reset + weights["gates"].T @ d_gates
    flat = by_byte.transpose(1, 0, 2).reshape(3 * hidden, -1)
    out["byte"] = np.stack([np.bincount(bytes_.ravel(), row, 256) for row in flat]).astype("f4")
    return out


def train(texts: list[bytes], languages: list[str], hidden: int = 8, steps: int = 400, batch: int = 128,
          length: int = 96, seed: int = 0) -> Network:
    """Fit the network so that every position of a snippet names the snippet's language.

    Batches hold as many snippets of each language; all are cut or repeated to ``length`` bytes.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    target = np.array([names.index(x) for x in languages])
    data = np.stack([np.resize(np.frombuffer(t, np.uint8), length) for t in texts]) if texts else None
    net = Network(names, _new_direction(rng, hidden), _new_direction(rng, hidden),
                  {"forward": rng.normal(0, 0.1, (len(names), hidden)).astype("f4"),
                   "backward": rng.normal(0, 0.1, (len(names), hidden)).astype("f4"),
                   "bias": np.zeros((len(names), 1), "f4")})
    groups = [np.flatnonzero(target == i) for i in range(len(names))]
    parts = (net.forward, net.backward, net.head)
    moments = [{k: [np.zeros_like(v), np.zeros_like(v)] for k, v in part.items()} for part in parts]
    for step in range(1, steps + 1 if len(names) > 1 else 1):
        chosen = np.concatenate([rng.choice(g, -(-batch // len(names))) for g in groups])
        # Half the snippets change language on the way, so that positions are told by what is near.
        other, cut = rng.permutation(chosen), rng.integers(0, 2 * length, chosen.size)
        after = np.arange(length)[:, None] >= cut
        bytes_ = np.where(after, data[other].T, data[chosen].T)
        truth = np.where(after, target[other], target[chosen])
        ahead, back = [], []
        states = np.stack(list(_run(net.forward, bytes_, None, ahead)))
        reverse = np.stack(list(_run(net.backward, bytes_[::-1], None, back)))[::-1]
        error = _softmax(net.head["forward"] @ states + net.head["backward"] @ reverse + net.head["bias"])
        error[np.arange(length)[:, None], truth, np.arange(chosen.size)] -= 1
        error /= error.shape[0] * error.shape[2]
        found = (_gradients(net.forward, bytes_, ahead, net.head["forward"].T @ error),
                 _gradients(net.backward, bytes_[::-1], back, (net.head["backward"].T @ error)[::-1]),
                 {"forward": np.einsum("tcb,thb->ch", error, states),
                  "backward": np.einsum("tcb,thb->ch", error, reverse), "bias": error.sum((0, 2))[:, None]})
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for part, gradient, moment in zip(parts, found, moments):
            for k, g in gradient.items():
                m, v = moment[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                part[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def labelled_snippets(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1000,
                      length: int = 96) -> DataFrame:
    """(lang, snippet) of at most ``per_language`` texts of each language, from anywhere in the text.

    The texts with the smallest hashes are taken, so the sample depends on nothing but the rows.
    Copies of a text count once, else one text could fill a language's sample.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.xxhash64(text).alias("h"), F.col(text).alias("text"))
    # Only rows whose hash lies in the lowest part of its range can be among a language's smallest.
    # That part holds about four times the sample, so a common language is never sorted whole.
    # An estimate of the different texts is close enough for that.
    counts = rows.groupBy("lang").agg(F.approx_count_distinct("h")).collect()
    share = F.lit(1.0)
    for name, n in counts:
        if n > 4 * per_language:
            share = F.when(F.col("lang") == name, 4 * per_language / n).otherwise(share)
    start = F.pmod(F.col("h"), F.greatest(F.char_length("text") - length, F.lit(0)) + 1).cast("int") + 1
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    return (rows.where(F.col("h") / 2.0**64 + 0.5 <= share)
            .select("lang", "h", F.substring("text", start, F.lit(length)).alias("snippet"))
            .distinct().withColumn("rank", rank).where(F.col("rank") <= per_language).select("lang", "h", "snippet"))


def fit(spark: SparkSession, labelled: DataFrame, text: str = "text", lang: str = "lang",
        per_language: int = 1000) -> Network:
    """A network trained on a bounded sample: at most ``per_language`` snippets of each language."""
    configure(spark)
    rows = sorted(labelled_snippets(labelled, text, lang, per_language).collect())
    return train([r.snippet.encode("utf-8", "surrogatepass") for r in rows], [r.lang for r in rows])


def identify(spark: SparkSession, docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score`` (its probability over all positions).

    A null text, or one without letters, is ``und`` with score 0, and so is
    every text if the network has learned no language.  All rows and columns
    stay; input columns of the two names are replaced.
    """
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        net = shared.value
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
        known = [i for i, t in enumerate(texts) if t and LETTER.search(t) and net.languages]
        while known:
            some, size = [], 0
            while known and size < 2 << 20:
                some.append(known.pop())
                size += len(texts.iloc[some[-1]])
            found = net.pooled([texts.iloc[i].encode("utf-8", "surrogatepass") for i in some])
            best = found.argmax(1)
            out.iloc[some, 0] = [net.languages[b] for b in best]
            out.iloc[some, 1] = np.clip(found[np.arange(len(some)), best], 0, 1)
        return out

    # Else a filter on the result would be moved below it and run the network a second time.
    once = predict.asNondeterministic()
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*kept, once(text).alias("_found")).select(*kept, "_found.lang_pred", "_found.score")
