"""Language identification with averaged subword embeddings.

A word's subwords are its letter n-grams, hashed into a table of embeddings.  A
text is the mean of its subwords' embeddings, and a linear softmax over that mean
gives the languages' probabilities.  Embeddings and softmax are trained together
by stochastic gradient descent, on whole texts and on short cuttings of them.

On texts and cuttings kept aside, a temperature is fitted that brings the
probabilities in line with how often the answers are right.  An answer whose
calibrated probability is below a half is rejected: it is more likely wrong.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow import bound_batches
from tessera.llm.samples import held_out, labelled_sample
from tessera.sources.tables import load_table

SAMPLE_PER_LANGUAGE = 300  # documents of each language that a fit may use
BUCKETS, WIDTH = 4096, 16
UNKNOWN = "und"
ACCEPTED_FROM = 0.5  # calibrated probability from which an answer is accepted
REMEMBERED_GRAMS = 200_000
REMEMBERED_TRIPLES = 200_000
LETTERS_AT_ONCE = 1 << 18  # of a long text

_LETTERS = regex.compile(r"\p{L}+")


class _Buckets(dict):
    """Buckets of the n-grams seen so far; texts have far fewer of them than words."""

    def __missing__(self, gram: str) -> int:
        if len(self) > REMEMBERED_GRAMS:
            self.clear()
        bucket = self[gram] = xxhash.xxh32_intdigest(gram.encode()) % BUCKETS
        return bucket


_bucket_of = _Buckets().__getitem__


def subword_buckets(word: str) -> list[int]:
    """Buckets of the letter n-grams (1 to 3, with word borders) of a word."""
    out = []
    for letters in _LETTERS.findall(word.lower()):
        marked = f"<{letters}>"
        for size in (1, 2, 3):
            edge = size == 1  # a border alone says nothing
            out += map(_bucket_of, [marked[i:i + size] for i in range(edge, len(marked) - size + 1 - edge)])
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Each bucket's share in the languages' logits, and how sharp these are."""

    languages: tuple[str, ...]
    logits: np.ndarray  # bucket x language: embeddings times softmax weights
    bias: np.ndarray
    temperature: float

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        z = (means + self.bias) / self.temperature
        e = np.exp(z - z.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    table = np.zeros(0x110000, bool)
    for letters in _LETTERS.finditer("".join(map(chr, range(len(table))))):
        table[letters.start():letters.end()] = True
    return table


class _LetterLogits(dict):
    """Packed sums of logits and numbers of the subwords that a letter adds to a word.

    Those are the letter itself, the pair with what stands before it, the triple with
    both neighbours and, for a word's last letter, the pair with the border.  So they
    follow from the letter and its neighbours, and texts have few such triples."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model

    def __missing__(self, key: int) -> bytes:
        triple = "".join(chr(key >> shift & 0x1FFFFF) for shift in (42, 21, 0))
        grams = [triple[1], triple[:2], triple] + [triple[1:]] * (triple[2] == ">")
        sums = self.model.logits[list(map(_bucket_of, grams))].sum(0)
        packed = self[key] = np.append(sums, len(grams)).astype(np.float32).tobytes()
        return packed

    def mean(self, text: str) -> np.ndarray | None:
        """The mean logits of a text, or None if it has no letter."""
        text, sums = f" {text.lower()} ", np.zeros(len(self.model.languages) + 1)
        for at in range(1, len(text) - 1, LETTERS_AT_ONCE):
            part = text[at - 1:at + LETTERS_AT_ONCE + 1].encode("utf-32-le", "surrogatepass")
            codes = np.frombuffer(part, np.uint32).astype(np.int64)
            letter = _is_letter()[codes]
            before, after = np.where(letter, codes, ord("<"))[:-2], np.where(letter, codes, ord(">"))[2:]
            keys, counts = np.unique((before << 42 | codes[1:-1] << 21 | after)[letter[1:-1]], return_counts=True)
            table = np.frombuffer(b"".join(map(self.__getitem__, keys.tolist())), np.float32)
            sums += counts @ table.reshape(-1, len(sums)).astype(float)
        if len(self) > REMEMBERED_TRIPLES:
            self.clear()
        return sums[:-1] / sums[-1] if sums[-1] else None


def _cuttings(text: str, rng: np.random.Generator, n: int) -> list[str]:
    words = text.split()
    sizes = rng.integers(1, 13, n)
    return [" ".join(words[at:at + k]) for at, k in zip(rng.integers(0, max(1, len(words) - 1), n), sizes)]


def fit_language(texts: list[str], langs: list[str], seed: int = 1, epochs: int = 5,
                 batch: int = 64, rate: float = 2.0) -> LanguageModel:
    """Train on texts and their languages.  A tenth of the texts is kept aside to
    fit the temperature.  Without texts, the model knows no language."""
    languages = tuple(sorted(set(langs)))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    rng = np.random.default_rng(seed)
    known: dict[str, list[int]] = {}
    rows, answers, aside = [], [], []
    for i, (text, lang) in enumerate(zip(texts, langs)):
        for part in [text, *_cuttings(text, rng, 3)]:
            words = part.split()
            known |= {w: subword_buckets(w) for w in set(words) - known.keys()}
            buckets = [b for w in words for b in known[w]]
            if buckets:
                rows.append(np.unique(buckets, return_counts=True))
                answers.append(languages.index(lang))
                aside.append(i % 10 == 9)
    embeddings = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    softmax, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    y, aside = np.array(answers, int), np.array(aside, bool)

    def dense(chosen: np.ndarray) -> np.ndarray:
        x = np.zeros((len(chosen), BUCKETS), np.float32)
        for i, r in enumerate(chosen):
            x[i, rows[r][0]] = rows[r][1] / rows[r][1].sum()
        return x

    learn = np.flatnonzero(~aside)
    steps, step = epochs * -(-len(learn) // batch), 0
    for _ in range(epochs):
        rng.shuffle(learn)
        for at in range(0, len(learn), batch):
            chosen = learn[at:at + batch]
            x = dense(chosen)
            hidden = x @ embeddings
            z = hidden @ softmax + bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(chosen)), y[chosen]] -= 1
            p *= rate * (1 - step / steps) / len(chosen)
            back = p @ softmax.T
            softmax -= hidden.T @ p * 10
            bias -= p.sum(0)
            embeddings -= x.T @ back * 10
            step += 1
    logits = embeddings @ softmax

    test = np.flatnonzero(aside) if aside.any() else np.arange(len(rows))
    means = np.concatenate([np.zeros((0, len(languages))),
                            *(dense(test[i:i + 256]) @ logits for i in range(0, len(test), 256))])

    def loss(temperature: float) -> float:
        p = LanguageModel(languages, logits, bias, temperature).probabilities(means)
        return -np.log(p[np.arange(len(test)), y[test]] + 1e-9).sum()

    return LanguageModel(languages, logits, bias, min(map(float, np.geomspace(0.1, 10, 41)), key=loss))


def fit_language_of(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on up to ``per_language`` documents of each language, whole texts."""
    sample = labelled_sample(docs, "lang", per_language)
    rows = (docs.select("doc_id", "text").where("text IS NOT NULL")
            .join(F.broadcast(sample), "doc_id").select("text", "lang").orderBy("lang", F.xxhash64("text")).collect())
    return fit_language([r["text"] for r in rows], [r["lang"] for r in rows])


def identify_language(spark: SparkSession, text: str, model: LanguageModel) -> Column:
    """struct<lang_pred string, score double, accepted boolean> of a text column.

    A null text, or one without a letter, is ``und`` with score 0, and so is every
    text if nothing could be learned; these are not accepted, and neither are
    answers with a probability below ``ACCEPTED_FROM``.
    """
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    tables: dict[int, _LetterLogits] = {}

    def identify(texts: pa.Array) -> pa.Array:
        letters = tables.setdefault(0, _LetterLogits(shared.value))
        model, langs, scores = letters.model, [], []
        for t in texts:
            mean = letters.mean(t.as_py() or "") if model.languages else None
            p = np.zeros(1) if mean is None else model.probabilities(mean)
            langs.append(UNKNOWN if mean is None else model.languages[int(p.argmax())])
            scores.append(float(p.max()))
        accepted = [lang != UNKNOWN and s >= ACCEPTED_FROM for lang, s in zip(langs, scores)]
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            names=["lang_pred", "score", "accepted"])

    return F.arrow_udf(identify, "lang_pred string, score double, accepted boolean")(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = load_table(spark, data_dir, "documents")
    found = identify_language(spark, "text", fit_language_of(docs))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), found.alias("f")).select(
        "doc_id", "held_out", "f.lang_pred", "f.score", "f.accepted")
