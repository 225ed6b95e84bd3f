"""Language identification in two steps: the family first, then the language within it.

Both steps are linear support vector machines over hashed letter trigrams of the whole
text.  A machine for every pair of families votes for the family; within it, a machine
for every pair of its languages votes for the language, so each only has to learn what
tells two close relatives apart.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickforge.llm.arrow_maps import map_texts
from tickforge.llm.folds import held_out, labelled_sample
from tickforge.sources.tables import read_table

#: Language families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv", "romance": "ca es fr gl it pt ro", "slavic": "bg cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu", "baltic": "lt lv", "turkic": "az kk tr uz", "indic": "bn gu hi mr ne pa ur",
    "semitic": "ar he mt", "sinitic": "zh", "celtic": "cy ga gd", "dravidian": "kn ml ta te",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
BUCKETS = 1 << 13
UNKNOWN = "und"
#: ASCII characters other than letters part words.
TO_SPACE = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
SAMPLE_PER_LANGUAGE = 1000
#: Training texts are also cut to pieces of so many words, since short texts are the hard ones.
PIECE_WORDS = 12


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of a text and the square roots of their counts, scaled to length 1."""
    data = b" " + b" ".join(text.lower().encode().translate(TO_SPACE).split()) + b" "
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.empty(0, np.uint16), np.empty(0, np.float32)
    mixed = (codes[:-2] * np.uint32(65599) + codes[1:-1]) * np.uint32(65599) + codes[2:]
    counts = np.bincount((mixed * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    roots = np.sqrt(counts[found])
    return found.astype(np.uint16), (roots / np.linalg.norm(roots)).astype(np.float32)


class TrigramTable:
    """Trigrams of many texts; only the rows that are asked for become full vectors."""

    def __init__(self, texts: list[str]):
        rows = [trigrams(t) for t in texts]
        self.ends = np.cumsum([0, *(len(found) for found, _ in rows)])
        self.buckets = np.concatenate([np.empty(0, np.uint16), *(found for found, _ in rows)])
        self.values = np.concatenate([np.empty(0, np.float32), *(roots for _, roots in rows)])

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        """Full vectors of some texts, with a last component of 1 for the bias."""
        full = np.zeros((len(rows), BUCKETS + 1), np.float32)
        full[:, -1] = 1
        sizes = self.ends[rows + 1] - self.ends[rows]
        at = np.arange(sizes.sum()) + np.repeat(self.ends[rows] - (np.cumsum(sizes) - sizes), sizes)
        full[np.repeat(np.arange(len(rows)), sizes), self.buckets[at]] = self.values[at]
        return full


def fit_svm(table: TrigramTable, rows: np.ndarray, y: np.ndarray, rounds: int = 30, penalty: float = 1e-4) -> np.ndarray:
    """Linear support vector machine by averaged subgradient steps over some rows of a table.

    ``y`` is 1 or -1 for each of ``rows``; the last weight is the bias.  Full vectors exist
    for one step's texts at a time, so memory depends neither on their number nor on that
    of the machines.
    """
    rng = np.random.default_rng(0)
    share = np.where(y > 0, (y > 0).mean(), (y < 0).mean())
    weights, mean, step = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), 0
    parts = max(1, len(rows) // 64)
    for r in range(rounds):
        for part in np.array_split(rng.permutation(len(rows)), parts):
            step += 1
            rate = 1 / (penalty * (step + 1000))
            x = table.vectors(rows[part])
            wrong = y[part] * (x @ weights) < 1
            pull = (y[part] / share[part])[wrong] @ x[wrong] / (2 * len(part))
            weights = weights * (1 - rate * penalty) + rate * pull
            if r >= rounds // 2:
                mean += weights
    sizes = [np.abs(table.vectors(part) @ mean).sum() for part in np.array_split(rows, parts)]
    return (mean / max(1, sum(sizes) / len(rows))).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Groups of classes with a weight vector for each pair: ``families`` and, by family, ``languages``."""

    families: tuple[str, ...]
    languages: dict[str, tuple[str, ...]]
    pairs: dict[tuple[str, str], np.ndarray]

    def _vote(self, found: np.ndarray, values: np.ndarray, classes: tuple[str, ...]) -> tuple[str, float]:
        won, sure = dict.fromkeys(classes, 0.0), dict.fromkeys(classes, 1.0)
        for a, b in combinations(classes, 2):
            w = self.pairs[a, b]
            chance = 1 / (1 + np.exp(-4 * float(values @ w[found] + w[-1])))
            won[a if chance >= 0.5 else b] += 1
            sure[a], sure[b] = min(sure[a], chance), min(sure[b], 1 - chance)
        best = max(classes, key=lambda c: (won[c], sure[c]))
        return best, sure[best]

    def predict(self, text: str) -> tuple[str, float]:
        """Language and confidence; ``und`` with 0 for a text without letters."""
        if not self.families or not has_letter(text):
            return UNKNOWN, 0.0
        x = trigrams(text)
        family, sure = self._vote(*x, self.families)
        language, more = self._vote(*x, self.languages[family])
        return language, min(1.0, max(0.0, sure * more))


def fit_languages(rows: list[tuple[str, str]]) -> LanguageModel:
    """Fit the machines from ``(text, language)`` rows."""
    texts, names = [], []
    for text, name in rows:
        words = text.split()
        start = len(words) // 2
        for piece in (text, " ".join(words[start:start + PIECE_WORDS]), " ".join(words[start:start + 3])):
            if has_letter(piece):
                texts.append(piece)
                names.append(name)
    table = TrigramTable(texts)
    names = np.array(names, dtype=object)
    groups: dict[str, list[str]] = {}
    for name in sorted(set(names)):
        groups.setdefault(FAMILY_OF.get(name, f"own {name}"), []).append(name)
    family = np.array([FAMILY_OF.get(n, f"own {n}") for n in names], dtype=object)
    pairs = {}
    for classes, of in ((tuple(groups), family), *((tuple(g), names) for g in groups.values())):
        for a, b in combinations(classes, 2):
            rows_of = np.flatnonzero((of == a) | (of == b))
            pairs[a, b] = fit_svm(table, rows_of, np.where(of[rows_of] == a, 1.0, -1.0))
    return LanguageModel(tuple(groups), {f: tuple(g) for f, g in groups.items()}, pairs)


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the columns ``keep``.

    A text that is null, empty or without letters gives ``und`` and 0.  Whole texts are
    read row by row, so repeated rows repeat and an empty table stays empty; kept columns
    of the new names are replaced.
    """
    packed = pickle.dumps(model)

    def run():
        own = pickle.loads(packed)

        def apply(texts: list[bytes]) -> list[pa.Array]:
            found = [own.predict(t.decode()) for t in texts]
            return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

        return apply

    return map_texts(docs, text, list(keep), "lang_pred string, score double", run)


def document_languages(spark: SparkSession, base: str, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Language of every stored document, by a model fitted on a bounded sample of the training documents."""
    docs = read_table(spark, base, "documents")
    model = fit_languages(labelled_sample(docs, docs.select("doc_id", "lang"), "lang", per_language))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
