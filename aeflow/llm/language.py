"""Language of whole texts, in two steps: first the language family, then the language within it.

Families that share an alphabet differ in their common letter runs, so a linear support vector
machine for each family tells them apart. Within a family, one machine for every two languages
votes. All machines read hashed byte trigrams of the whole text.
"""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeflow.llm.words import text_slices
from aeflow.sources.tables import read_table

#: Languages by family (ISO 639-1 codes). A language not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "uz"],
    "semitic": ["ar", "he", "mt"],
    "iranian": ["fa", "ku", "ps", "tg"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "dravidian": ["kn", "ml", "ta", "te"],
    "austronesian": ["id", "jv", "ms", "tl"],
}
UNKNOWN = "und"
_BUCKETS = 1 << 13
#: Buckets of all texts, and texts, whose products are summed at once.
PART_BUCKETS = 256
#: Texts taken for noise with at least this score are dropped; of 3,028 labelled texts that no model had seen, none reached it.
NOISE_SCORE = 0.65


def _trigrams(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes from each byte on; A-Z count as a-z, and white space, digits and symbols as one.
    Nothing is read beyond the end of a text (``ends``)."""
    code = _CODES[data].astype(np.uint32)
    second, third = np.r_[code[1:], np.uint32(0)][: len(code)], np.r_[code[2:], np.zeros(2, np.uint32)][: len(code)]
    second[ends[ends > 0] - 1] = third[ends[ends > 0] - 1] = third[ends[ends > 1] - 2] = 0
    joined = code | second << np.uint32(8) | third << np.uint32(16)
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - 13)


_CODES = np.arange(256, dtype=np.uint8)
_CODES[:128] = 32
_CODES[97:123] = np.arange(97, 123)
_CODES[65:91] = np.arange(97, 123)


class _Profiles:
    """The roots of the trigram shares of many texts. Only the buckets that a text has are held, as few of all are."""

    def __init__(self, texts: list[str]):
        buckets, values = [], []
        for text in texts:
            data = np.frombuffer(text.encode(), np.uint8)
            own, counts = np.unique(_trigrams(data, np.array([len(data)])), return_counts=True)
            buckets.append(own.astype(np.uint16))
            values.append(np.sqrt(counts / max(1, len(data))))
        self.size = len(texts)
        self.text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(own) for own in buckets])
        self.bucket, self.value = np.concatenate(buckets or [np.empty(0, np.uint16)]), np.concatenate(values or [np.empty(0)])

    def products(self) -> np.ndarray:
        """Inner product of every two texts, each with a 1 behind its profile; only PART_BUCKETS buckets are written out at once."""
        total = np.ones((self.size, self.size))
        for first in range(0, _BUCKETS, PART_BUCKETS):
            at = np.flatnonzero((self.bucket >= first) & (self.bucket < first + PART_BUCKETS))
            part = np.zeros((self.size, PART_BUCKETS))
            part[self.text[at], self.bucket[at] - first] = self.value[at]
            for row in range(0, self.size, PART_BUCKETS):
                total[row : row + PART_BUCKETS] += part[row : row + PART_BUCKETS] @ part.T
        return total

    def weighted_sum(self, shares: np.ndarray) -> np.ndarray:
        """The sum of all profiles and the 1 behind each, each times its text's share."""
        return np.r_[np.bincount(self.bucket, shares[self.text] * self.value, _BUCKETS), shares.sum()]


def _train(products: np.ndarray, y: np.ndarray, epochs: int = 60, penalty: float = 1e-3) -> np.ndarray:
    """Each example's share in the weights of a linear support vector machine for labels -1 and 1, by
    averaged subgradient steps; both classes weigh the same. The steps need only the examples' ``products``."""
    share = y * np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())
    parts, average = np.zeros(len(y)), np.zeros(len(y))
    for step in range(1, 20 * epochs + 1):
        inside = y * (products @ parts) < 1
        parts = parts - (penalty * parts - share * inside) / (penalty * (step + 100))
        if step > 10 * epochs:
            average += parts
    return average / (10 * epochs)


class LanguageModel:
    """Machines for families and for the language pairs within them, fitted on labelled texts."""

    def __init__(self, texts: list[str], languages: list[str]):
        family = {code: name for name, codes in FAMILIES.items() for code in codes}
        profiles = _Profiles(texts)
        products = profiles.products()
        own = np.array(languages)
        group = np.array([family.get(code, code) for code in languages])
        self.families = {str(g): sorted({str(c) for c in own[group == g]}) for g in sorted(set(group))}
        self.family_weights = {}
        for g in self.families if len(self.families) > 1 else []:
            self.family_weights[g] = profiles.weighted_sum(_train(products, np.where(group == g, 1, -1)))
        self.pair_weights = {}
        for codes in self.families.values():
            for a, b in combinations(codes, 2):
                some = np.flatnonzero((own == a) | (own == b))
                shares = np.zeros(len(own))
                shares[some] = _train(products[np.ix_(some, some)], np.where(own[some] == a, 1, -1))
                self.pair_weights[a, b] = profiles.weighted_sum(shares)

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Language and score of each text; the score is the least certainty of the two steps."""
        machines = [*self.family_weights.values(), *self.pair_weights.values()]
        margins = np.zeros((len(texts), len(machines)))
        weights = np.array(machines).reshape(len(machines), _BUCKETS + 1)
        for row, data, offsets in text_slices(texts):
            buckets = _trigrams(data, offsets[1:])
            of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            keys, counts = np.unique(of * _BUCKETS + buckets, return_counts=True)
            of, buckets = keys // _BUCKETS, keys % _BUCKETS
            values = np.sqrt(counts / np.maximum(1, np.diff(offsets))[of])
            for k, own in enumerate(weights):
                margins[row : row + len(offsets) - 1, k] = np.bincount(of, own[buckets] * values, len(offsets) - 1) + own[-1]
        sure = 1 / (1 + np.exp(-3 * np.clip(margins, -50, 50)))
        family_at = {name: k for k, name in enumerate(self.family_weights)}
        pair_at = {pair: len(family_at) + k for k, pair in enumerate(self.pair_weights)}
        names = list(self.families)
        best = sure[:, : len(names)].argmax(axis=1) if family_at else np.zeros(len(texts), int)
        codes, scores = [], []
        for row, k in enumerate(best):
            members = self.families[names[k]]
            chance = {c: 1.0 for c in members}
            votes = dict.fromkeys(members, 0)
            for a, b in combinations(members, 2):
                p = sure[row, pair_at[a, b]]
                votes[a if p >= 0.5 else b] += 1
                chance[a], chance[b] = min(chance[a], p), min(chance[b], 1 - p)
            code = max(members, key=lambda c: (votes[c], chance[c]))
            codes.append(code)
            scores.append(float(min(chance[code], sure[row, k] if family_at else 1.0)))
        return codes, scores


def noise_like(texts: list[str], most: int = 300) -> list[str]:
    """Up to ``most`` texts without language: the letters of ``texts`` in random order, in every second one mostly replaced by digits and marks."""
    order = random.Random(0)
    noise = []
    for k, text in enumerate(texts[:: max(1, len(texts) // most)][:most]):
        letters = order.sample(text, min(len(text), 2000))
        if k % 2:
            few = 0.1 if k % 4 == 1 else 0.0
            letters = [order.choice("0123456789 #|") if c.isalpha() and order.random() >= few else c for c in letters]
        noise.append("".join(letters))
    return noise


def fit_language_model(labelled: DataFrame, per_language: int = 300, noise: bool = False) -> LanguageModel:
    """Fit on ``labelled`` (doc_id, text, lang): for each language the ``per_language`` texts with the
    smallest hash of doc_id, a bounded sample. Rows with a null language or text, or an empty one, are left out.
    With ``noise``, the model also learns to tell texts without language, as ``und``."""
    known = labelled.where("lang IS NOT NULL AND length(trim(text)) > 0")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_language).select("doc_id")
    rows = known.join(F.broadcast(chosen.distinct()), "doc_id").select("doc_id", "text", "lang").collect()  # at most per_language for each language
    rows.sort(key=lambda r: (r.lang, r.doc_id, r.text))
    without = noise_like([r.text for r in rows], per_language) if noise else []
    return LanguageModel([r.text for r in rows] + without, [r.lang for r in rows] + [UNKNOWN] * len(without))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs`` from its whole ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0; so is every text when the model
    has seen no labelled one. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            codes, scores = shared.value.predict(batch["text"]) if shared.value.families else ([UNKNOWN] * len(batch), [0.0] * len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes, pa.string()), pa.array(scores, pa.float64()), batch["letters"]], ["doc_id", "lang_pred", "score", "letters"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    found = docs.select("doc_id", "text", letters).mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double, letters boolean")
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def held_out(doc_id: str = "doc_id"):
    """True for the third of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return identify_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that have no letter, or that a model of all labelled ones takes for noise.

    Without labelled documents there is no model, and every document with a letter stays."""
    model = fit_language_model(docs, noise=True)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    noise = (F.col("lang_pred") == UNKNOWN) & ((F.col("score") == 0) | (F.col("score") >= NOISE_SCORE))
    return docs.join(identify_language(docs, model).where(noise).select("doc_id"), "doc_id", "left_anti")
