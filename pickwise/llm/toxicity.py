"""Toxicity of texts that hide their words: a noisy-channel decoder and a score of restored words.

Words with digits or signs in place of letters, dots between letters, long repeats, and letters set
apart by spaces become lattices of the characters that may have been meant. The Viterbi path under
a character language model restores the word. Where letters are set apart, a word may also end at
any of them: known words by their frequency, others by the character model. A text's score comes from the weights of its
restored words, learned from labelled texts that went through the same decoder: from the heaviest one and from their sum,
since in a long text many slight weights add up to as much as an insult.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.tables import fold, labelled_texts, read
from pickwise.llm.words import LOWER, Words, distinct, find_words, portions

#: Letters that a digit or sign may stand for.
LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "aeiou",
}
#: Signs that may be set between letters.
BETWEEN = ".-_*~'/,|+"
#: Log10 probability of writing a sign for a letter, of a sign in between, and of a letter repeated.
SWAP, INSERT, REPEAT = -1.0, -0.7, -0.3
EDGE = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "$@")
SIGNS_AT_EDGE = re.compile(r"^([$@])\1+|([$@])\2*$")
LONG_REPEAT = re.compile(r"(.)\1\1")
CODES = 27
#: Letters of the longest word that is sought among letters set apart, unless it is a known one.
LONGEST = 24
#: Log10 probability that a word is none of the known ones. A word as frequent as KNOWN of all, and found twice, is known.
UNKNOWN, KNOWN = -1.5, 1e-6
#: Share of the learned forms that chance may explain. Such forms are rare, so few other texts hold them.
BY_CHANCE = 0.2


@dataclass
class Decoder:
    """trigrams[a, b, c]: log10 probability of letter c after a and b; 0 is a word's edge. known: that of frequent words."""

    trigrams: np.ndarray
    known: dict[str, float] = field(default_factory=dict)
    restored: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.long = sorted({len(word) for word in self.known if len(word) > LONGEST})

    def __call__(self, word: str) -> str:
        """The word in lower case, without signs at its edges and with its letters restored."""
        core = word.strip(EDGE)
        if core.isalpha() and not LONG_REPEAT.search(core):
            return core
        core = SIGNS_AT_EDGE.sub("", core)
        if core.isalpha() and not LONG_REPEAT.search(core) or not any("a" <= c <= "z" for c in core):
            return core
        if core not in self.restored:
            if len(self.restored) > 200_000:
                self.restored.clear()
            self.restored[core] = self.viterbi(core)
        return self.restored[core]

    def split(self, run: str) -> list[str]:
        """The likeliest words behind letters that were set apart by spaces."""
        if not any("a" <= c <= "z" for c in run):
            return [self(run)]
        best, begin, words = [0.0] + [-np.inf] * len(run), [0] * (len(run) + 1), [""] * (len(run) + 1)
        for j in range(1, len(run) + 1):
            long = [j - n for n in self.long if n <= j and run[j - n : j] in self.known]
            for i in [*long, *range(max(0, j - LONGEST), j)]:
                word = self(run[i:j])
                changed = SWAP * sum(c not in word for c in run[i:j])
                score = best[i] + changed + (self.known[word] if word in self.known else UNKNOWN + self.spelled(word))
                if score > best[j]:
                    best[j], begin[j], words[j] = score, i, word
        found, at = [], len(run)
        while at:
            found.append(words[at])
            at = begin[at]
        return found[::-1]

    def spelled(self, word: str) -> float:
        """Log10 probability of a word's characters; any but a-z count as the rarest letters do."""
        a = b = 0
        total = 0.0
        for c in word:
            code = ord(c) - 96 if "a" <= c <= "z" else -1
            total += self.trigrams[a, b, code] if code > 0 else -3.0
            a, b = b, max(code, 0)
        return total + self.trigrams[a, b, 0]

    def viterbi(self, word: str) -> str:
        """The likeliest letters behind a word; a word that no letters fit stays as it is."""
        paths = {(0, 0): (0.0, "")}
        at = 0
        while at < len(word):
            char, end = word[at], at + 1
            while end < len(word) and word[end] == char:
                end += 1
            letters = char if "a" <= char <= "z" else LOOKS_LIKE.get(char, "")
            if not letters and char not in BETWEEN:
                return word
            swap = 0.0 if char in letters else SWAP
            options = [(x * n, swap * min(n, end - at) + REPEAT * (end - at - n)) for x in letters for n in (1, 2) if n <= end - at]
            if char in BETWEEN:
                options.append(("", INSERT))
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in paths.items():
                for added, cost in options:
                    key, total = (a, b), score + cost
                    for c in added:
                        code = ord(c) - 96
                        total += self.trigrams[key[0], key[1], code]
                        key = key[1], code
                    if key not in after or total > after[key][0]:
                        after[key] = total, text + added
            paths, at = after, end
        return max((score + self.trigrams[a, b, 0], text) for (a, b), (score, text) in paths.items())[1]


def _spaced_out(words: Words) -> tuple[np.ndarray, list[str]]:
    """Runs of three or more single characters in a row: the text of each, and the run without spaces."""
    single = words.stop - words.start == 1
    text = words.text
    edge = np.flatnonzero(np.r_[True, (single[1:] != single[:-1]) | (text[1:] != text[:-1]), True]) if len(single) else np.zeros(1, int)
    runs = [(i, j) for i, j in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True) if single[i] and j - i >= 3]
    joined = [LOWER[words.data[words.start[i:j]]].tobytes().decode() for i, j in runs]
    return text[[i for i, _ in runs]] if runs else np.empty(0, np.int64), joined


def restored_words(texts: pa.Array, decoder: Decoder) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Different restored words; and for each word, those of spaced-out runs too, its text and its place among them."""
    words = find_words(texts)
    strings, place = distinct(words, words.hashes())
    runs, joined = _spaced_out(words)
    parts = {run: decoder.split(run) for run in set(joined)}
    every = [decoder(w.lower()) for w in strings] + [w for run in joined for w in parts[run]]
    return every, np.r_[words.text, np.repeat(runs, [len(parts[run]) for run in joined])], np.r_[place, np.arange(len(strings), len(every))]


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of letter triples in words of plain letters."""
    for batch in batches:
        counts = np.zeros(CODES**3, np.int64)
        words = find_words(batch.column(0))
        strings, _ = distinct(words, words.hashes())
        plain = "  ".join(w for w in (w.lower().strip(EDGE) for w in strings) if w.isascii() and w.isalpha())
        codes = np.frombuffer(f"  {plain}  ".encode(), np.uint8).astype(np.int64)
        codes = np.where(codes == 32, 0, codes - 96)
        np.add.at(counts, codes[:-2] * CODES**2 + codes[1:-1] * CODES + codes[2:], 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["triple", "n"])


def _plain_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words of plain letters."""
    for batch in batches:
        words = find_words(batch.column(0))
        strings, place = distinct(words, words.hashes())
        strings = [w.lower().strip(EDGE) for w in strings]
        plain = np.array([w.isascii() and w.isalpha() for w in strings], bool)
        yield pa.RecordBatch.from_arrays([pa.array(strings, pa.string()), pa.array(np.bincount(place, minlength=len(strings)))], ["word", "n"]).filter(pa.array(plain))


def learn_decoder(texts: DataFrame) -> Decoder:
    """Character language model of the different plain words in a frame with one text column, and its frequent words."""
    counts = np.full(CODES**3, 0.1)
    for triple, n in texts.mapInArrow(_letters, "triple long, n long").groupBy("triple").sum("n").collect():
        counts[triple] += n
    counts = counts.reshape(CODES, CODES, CODES)
    words = texts.mapInArrow(_plain_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).persist()
    total = words.agg(F.sum("n")).first()[0] or 1
    known = {r["word"]: float(np.log10(r["n"] / total)) for r in words.where(F.col("n") >= max(2.0, KNOWN * total)).collect()}
    words.unpersist()
    return Decoder(np.log10(counts / counts.sum(axis=2, keepdims=True)), known)


def forms(word: str) -> list[str]:
    """What a word is known by: itself, and its first letters, which inflected and compound insults share."""
    return [word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) > n)]


def _form_texts(decoder: Decoder):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each form, how many toxic and how many other texts hold it."""
        for batch in batches:
            strings, text, place = restored_words(batch.column(0), decoder)
            number: dict[str, int] = {}
            known = [[number.setdefault(f, len(number)) for f in forms(w)] for w in strings]
            size = np.array([len(x) for x in known] + [0])
            begin, flat = np.cumsum(size) - size, np.array([f for x in known for f in x] + [0])
            own = size[place]
            inner = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            pairs = np.unique(np.repeat(text, own) * (len(number) + 1) + flat[np.repeat(begin[place], own) + inner])
            toxic = batch.column(1).to_numpy()[pairs // (len(number) + 1)] > 0
            form = pairs % (len(number) + 1)
            counts = [pa.array(np.bincount(form[x], minlength=len(number))) for x in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(list(number), pa.string()), *counts], ["word", "toxic", "clean"])

    return count


@dataclass
class ToxicityModel:
    """Weights of the forms of restored words, and how the heaviest of a text's weights and their sum become a probability."""

    decoder: Decoder
    weights: dict[str, float]
    intercept: float = 0.0
    slopes: tuple[float, float] = (0.0, 0.0)
    numbers: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.number = {form: k for k, form in enumerate(self.weights, 1)}
        self.weight = np.array([0.0, *self.weights.values()])

    def heaviest_form(self, word: str) -> int:
        """Number of a word's heaviest form, 0 if none has a weight."""
        if word not in self.numbers:
            if len(self.numbers) > 200_000:
                self.numbers.clear()
            self.numbers[word] = self.number.get(max((f for f in forms(word) if f in self.number), key=self.weights.get, default=None), 0)
        return self.numbers[word]

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The heaviest weight of the different forms found in each text, and their sum; a word counts by its heaviest form."""
        strings, text, place = restored_words(texts, self.decoder)
        form = np.array([self.heaviest_form(w) for w in strings] + [0])[place]
        text, form = np.divmod(np.unique(text[form > 0] * len(self.weight) + form[form > 0]), len(self.weight))
        heaviest = np.zeros(len(texts))
        np.maximum.at(heaviest, text, self.weight[form])
        return heaviest, np.bincount(text, self.weight[form], len(texts)).astype(float)

    def score(self, texts: pa.Array) -> np.ndarray:
        heaviest, total = self.evidence(texts)
        return 1 / (1 + np.exp(-(self.intercept + self.slopes[0] * heaviest + self.slopes[1] * total)))


def telling(toxic: np.ndarray, clean: np.ndarray, forms: np.ndarray, share: float) -> np.ndarray:
    """Which pairs of counts tell toxic texts, where so many forms are held by so many toxic and other texts.

    The exact binomial tail says how likely chance gives a form that many toxic texts. The limit on
    it is the highest at which chance explains no more than BY_CHANCE of the forms below it; counts
    too small to reach a limit add nothing to what chance explains there.
    """
    n = toxic + clean
    logs = np.r_[0.0, np.cumsum(np.log(np.arange(1, n.max(initial=0) + 1)))]
    limits = 10.0 ** -np.arange(1, 40, 0.1)
    tail, expected = np.ones(len(n)), np.zeros(len(limits))
    order = np.argsort(n, kind="stable")
    sizes, begin = np.unique(n[order], return_index=True)
    for size, own in zip(sizes.tolist(), np.split(order, begin[1:]), strict=False):
        # Tails below the mean exceed all limits, and by Bernstein's bound those beyond the last k are under 1e-45.
        mean = size * share
        first, last = int(mean), min(size, int(mean + 36 + np.sqrt(35**2 + 208 * mean)))
        k = np.arange(first, last + 1)
        chance = np.exp(logs[size] - logs[k] - logs[size - k] + k * np.log(share) + (size - k) * np.log1p(-share))
        tails = np.r_[np.cumsum(chance[::-1])[::-1], 0.0]
        tail[own] = np.where(toxic[own] < first, 1.0, tails[np.clip(toxic[own] - first, 0, len(k))])
        expected += forms[own].sum() * tails[np.searchsorted(-tails, -limits)]
    found = np.array([forms[tail <= limit].sum() for limit in limits])
    fits = limits[(found > 0) & (expected <= BY_CHANCE * found)]
    return tail <= fits.max(initial=0.0) if len(fits) else np.zeros(len(n), bool)


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all labelled documents outside the held-out fold.

    Copies count once. A form gets a weight if toxic texts hold it so much oftener than others that chance can't explain it.
    """
    known = labelled_texts(documents, labels, "toxic").groupBy("text").agg(F.max("label").alias("label")).persist()
    decoder = learn_decoder(known.select("text"))
    totals = {r["label"]: r["count"] for r in known.groupBy((F.col("label") > 0).cast("int").alias("label")).count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    share = (toxic + 0.5) / (toxic + clean + 1)
    counts = known.mapInArrow(_form_texts(decoder), "word string, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = counts.persist()
    pairs = counts.groupBy("toxic", "clean").agg(F.count("*").alias("forms")).toPandas()
    chosen = pairs[telling(*(pairs[c].to_numpy(np.int64) for c in ("toxic", "clean", "forms")), share)]
    odds = {(t, c): float(np.log((t + 0.5) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1))) for t, c in zip(chosen["toxic"].tolist(), chosen["clean"].tolist(), strict=True)}
    kept = counts.sparkSession.createDataFrame(list(odds), "toxic long, clean long")
    weights = {r["word"]: odds[r["toxic"], r["clean"]] for r in counts.join(F.broadcast(kept), ["toxic", "clean"]).orderBy("word").collect()}
    counts.unpersist()
    model = ToxicityModel(decoder, weights)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*map(pa.array, model.evidence(batch.column(0))), batch.column(1)], ["heaviest", "total", "label"])

    rows = known.mapInArrow(evidence, "heaviest double, total double, label int").groupBy(
        "heaviest", "total", (F.col("label") > 0).cast("int").alias("y")).agg(F.count("*").alias("n")).persist()
    if toxic and clean:
        model.intercept, *slopes = _logistic(rows, ["heaviest", "total"], share)
        model.slopes = tuple(slopes)
    else:
        model.intercept = float(np.log(share / (1 - share)))
    rows.unpersist()
    known.unpersist()
    return model


def _logistic(rows: DataFrame, names: list[str], share: float) -> list[float]:
    """Intercept and a slope for each named column by Newton's method, with a small penalty that keeps them finite.

    Each row stands for n texts of the class y. Rounding hides the order in which Spark adds.
    """
    b = np.array([np.log(share / (1 - share))] + [0.0] * len(names))
    x, n = [F.lit(1.0), *map(F.col, names)], F.col("n")
    upper = np.triu_indices(len(b))
    for _ in range(30):
        p = 1 / (1 + F.exp(-sum(float(slope) * c for slope, c in zip(b, x, strict=True))))
        weight, error = n * p * (1 - p), n * (F.col("y") - p)
        sums = rows.agg(*(F.sum(weight * x[i] * x[j]) for i, j in zip(*upper, strict=True)), *(F.sum(error * c) for c in x)).first()
        curve = np.zeros((len(b), len(b)))
        curve[upper] = curve.T[upper] = sums[: len(upper[0])]
        step = np.linalg.solve(curve + 0.1 * np.eye(len(b)), np.array(sums[len(upper[0]) :]) - 0.1 * b)
        b += step
        if np.abs(step).max() < 1e-10:
            break
    return [round(float(value), 9) for value in b]


def score_column(model: ToxicityModel):
    """Function of a text column: probability that the text is toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = portions(iter([pa.record_batch([texts], ["text"])]))
        return pa.array(np.concatenate([np.empty(0), *(model.score(p.column(0)) for p in parts)]))

    return score


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, null and empty texts included, and whether it is predicted to be toxic."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = train(documents, read(spark, folder, "labels"))
    scored = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score_column(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
