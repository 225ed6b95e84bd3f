"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled documents: one of ordinary text
and one that has the wording of toxic documents besides.  Wording means how words
begin; their endings vary with grammar and are left out there.  Text is read whole and
cut into windows of a few words.  A window that the second dictionary compresses much better than the
first reads like toxic text; the gains over all windows, related to the length of the
text, are compared with a threshold that was calibrated on labelled documents which
the dictionaries have not seen.

Scoring is a narrow pass over whole texts.  The model is a few ten kB.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.arrow_maps import map_texts
from tickforge.llm.folds import held_out, labelled_sample
from tickforge.sources.tables import read_table

WINDOW_WORDS = 8
ORDINARY_BYTES = 16 << 10
TOXIC_BYTES = 4 << 10
#: Bytes that the compressor replaces by a reference, at least.
MIN_MATCH = 5
#: Characters of the longest and of the shortest start of a word that can be toxic wording.
MAX_CHARS = 7
MIN_CHARS = 3
#: Toxic wording is used at least so often in toxic text, and so many times as often as elsewhere.
MIN_USES = 8
MIN_LIFT = 5
#: Toxic texts that have it, at least, and their share.  The more texts there are, the more
#: ordinary starts are frequent by chance.
MIN_TEXTS = 3
MIN_TEXT_SHARE = 0.03
MIN_GAIN = 0.5
#: Stands before each window and at the end of both dictionaries.  It makes every window worth
#: compressing; the library stores shorter input as it is, and all lengths would be equal.
LEAD = b"0123456789ABCDEFGH"
#: Labelled documents of each class that a model is fitted on, at most.
SAMPLE_PER_CLASS = 2000
PREDICTED = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    threshold: float

    def compressors(self) -> list:
        rules = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False,
            write_checksum=False, strategy=zstandard.STRATEGY_BTLAZY2, min_match=MIN_MATCH, window_log=17, hash_log=15,
            chain_log=15, search_log=4)
        made = []
        for text in (self.ordinary, self.toxic):
            words = zstandard.ZstdCompressionDict(text + LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=rules)
            made.append(zstandard.ZstdCompressor(dict_data=words, compression_params=rules).compress)
        return made


def _words(text: str) -> list[str]:
    return text.lower().split()


def _packed(words: list[str]) -> bytes:
    """Words with a blank on both sides of each, so that a match can tell a start from a middle."""
    return f" {' '.join(words)} ".encode()


def distance(text: str, compressors: list) -> float:
    """Bytes that the toxic dictionary saves over the ordinary one, related to the number of windows."""
    words, (ordinary, toxic) = _words(text), compressors
    total = n = 0
    for i in range(0, len(words), WINDOW_WORDS):
        window = LEAD + _packed(words[i:i + WINDOW_WORDS])
        gain = len(ordinary(window)) - len(toxic(window))
        total += gain if gain > MIN_GAIN else 0
        n += 1
    return total / (n + 4) ** 0.75


def _starts(words: Iterable[str]) -> Iterator[str]:
    return (w[:n] for w in words for n in range(MIN_CHARS, min(len(w), MAX_CHARS) + 1))


def _usage(texts: list[str]) -> tuple[Counter, int]:
    """How often word starts occur, counting a word once for each word it follows.

    Copies of a text repeat whole sequences and so add nothing.
    """
    seen = {pair for t in texts for pair in pairwise(["", *_words(t)])}
    return Counter(_starts(word for _, word in seen)), len(seen)


def toxic_wording(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Word starts that are far more frequent in toxic texts, the commonest first.

    A start that mostly goes on with one and the same letter is given with that letter,
    and one that begins with another of the list is left out.
    """
    (inside, n_in), (outside, n_out) = _usage(toxic), _usage(ordinary)
    texts = Counter(s for t in toxic for s in set(_starts(set(_words(t)))))
    least = max(MIN_TEXTS, MIN_TEXT_SHARE * len(toxic))
    marked = {s: n for s, n in inside.items() if n >= MIN_USES and texts[s] >= least
              and n / n_in > MIN_LIFT * (outside[s] + 0.5) / n_out}
    longer = Counter()
    for s, n in marked.items():
        longer[s[:-1]] = max(longer[s[:-1]], n)
    found: list[str] = []
    for s in sorted((s for s, n in marked.items() if 2 * longer[s] < n), key=lambda s: (-marked[s], s)):
        if not s.startswith(tuple(found)):
            found.append(s)
    return found


def fit_toxicity(rows: list[tuple[str, int]], share: float | None = None) -> ToxicityModel:
    """Make the dictionaries from three of five labelled texts and calibrate the threshold on the others.

    ``share`` is the part of all texts that is toxic, if ``rows`` has more or fewer of them.
    Without texts of both classes nothing can be told apart, and every score is 0.
    """
    rows = list(dict(rows).items())  # copies would pass as frequent wording
    learn = [r for i, r in enumerate(rows) if i % 5 < 3]
    check = [r for i, r in enumerate(rows) if i % 5 >= 3]
    toxic, ordinary = ([t for t, y in learn if y == k] for k in (1, 0))
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"", float("inf"))
    texts = [_packed(_words(t)) for t in ordinary]
    size = max(64, ORDINARY_BYTES // len(texts))
    plain = b" ".join(t[len(t) // 2:len(t) // 2 + size] for t in texts)[:ORDINARY_BYTES]
    # near the end of a dictionary a match costs least
    model = ToxicityModel(plain, plain + _packed(toxic_wording(toxic, ordinary))[:TOXIC_BYTES], 1.0)
    tools = model.compressors()
    scored = sorted(((distance(t, tools), y) for t, y in check), reverse=True)
    n = sum(y for _, y in scored)
    weight = n * (1 / share - 1) / (len(scored) - n) if share and n < len(scored) else 1.0
    return ToxicityModel(model.ordinary, model.toxic, best_threshold(scored, weight))


def best_threshold(scored: list[tuple[float, int]], weight: float = 1.0) -> float:
    """Threshold with the best F1 over ``(distance, label)`` in falling order, halfway to the next distance.

    An ordinary text counts ``weight`` times.
    """
    total, hits, best, at = sum(y for _, y in scored), 0, 0.0, 1.0
    for i, (x, y) in enumerate(scored):
        hits += y
        after = scored[i + 1][0] if i + 1 < len(scored) else 0.0
        quality = 2 * hits / (hits + weight * (i + 1 - hits) + total)
        if after < x and quality > best:
            best, at = quality, (x + after) / 2
    return at


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``score`` (0 to 1; 0.7 at the calibrated threshold) to the columns ``keep``.

    A null or empty text scores 0.  Rows are scored one by one, so repeated rows
    repeat and an empty table stays empty; a kept column named ``score`` is replaced.
    """
    packed = pickle.dumps(model)

    def run():
        own = pickle.loads(packed)
        tools, offset = own.compressors(), own.threshold * (1 / PREDICTED - 1)

        def apply(texts: list[bytes]) -> list[pa.Array]:
            x = np.array([distance(t.decode(), tools) for t in texts], dtype=float)
            return [pa.array(x / (x + offset))]

        return apply

    return map_texts(docs, text, list(keep), "score double", run)


def document_toxicity(spark: SparkSession, base: str, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Score every stored document with a model fitted on a bounded sample of the labelled ones."""
    docs = read_table(spark, base, "documents")
    labels = read_table(spark, base, "labels")
    share = labels.where(~held_out()).agg(F.avg("toxic")).first()[0]
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", per_class), share)
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= PREDICTED).cast("int").alias("predicted"))
