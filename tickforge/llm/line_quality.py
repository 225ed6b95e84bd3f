"""Line-first cleaning of documents.

Every line is judged on its own by punctuation, navigation and boilerplate
rules.  Failing lines are removed; a document that loses too much of its text
that way is rejected as a whole.  Two plain document rules come first: too few
words, or too many words inside repeated passages.

Only built-in column functions are used, so a document is read once, nothing is
shuffled, and the work of a partition is the length of its texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.sources.tables import read_table

#: White space besides the blank; a word is a run of characters other than these and the blank.
SPACES = "\t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
#: Menu entries are separated by these characters.
SEPARATORS = r"[|<>»›•·]+"
#: Phrases that stand in notices and hardly anywhere else, in English, German, French and Spanish.
NOTICES = (
    "all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
    "|licensed under|lizenziert unter|sous licence|bajo (?:la )?licencia"
    "|enable javascript|javascript aktivieren|activer javascript|active javascript"
    "|(?:we|site|website) uses? cookies|verwende[nt] cookies|utilis(?:e|ons) des cookies|utiliza(?:mos)? cookies"
)
#: Words that notices are made of, but ordinary sentences have too.
NOTICE_WORDS = (
    "cookie|copyright|privacy policy|terms of use|terms of service|subscribe|newsletter|sign up|log in|click here"
    "|powered by|datenschutz|datenschutzerklärung|nutzungsbedingungen|impressum|abonnieren|anmelden|hier klicken"
    "|politique de confidentialité|conditions d'utilisation|mentions légales|s'abonner|se connecter|cliquez ici"
    "|política de privacidad|términos de uso|aviso legal|suscríbete|suscribirse|iniciar sesión|haga clic aquí|©"
)


def _whole_words(phrases: str) -> str:
    """Pattern for any of ``phrases`` in either case, but not inside longer words."""
    return rf"(?iu)(?<!\p{{L}})({phrases})s?(?!\p{{L}})"


WINDOW = 8


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the rules; shares are of a line's words or of a text's word characters."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_share: float = 0.3
    max_shout_share: float = 0.3
    min_separators: int = 3
    max_separator_share: float = 0.15
    notice_chars: int = 300
    min_notice_words: int = 2
    max_button_words: int = 4
    max_lost_share: float = 0.4


def _words_of(text: Column) -> Column:
    for c in SPACES:  # plain replacement and a one-character split are far quicker than a pattern
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _joined(hashes: str, step: int) -> Column:
    """Hash of each window of twice ``step`` words from the hashes of its two halves."""
    return F.zip_with(hashes, F.slice(hashes, F.lit(step + 1), F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def _removed(line: Column, pattern: str) -> Column:
    """Characters of a line that match ``pattern``."""
    return F.length(line) - F.length(F.regexp_replace(line, pattern, ""))


def line_fails(line: Column, rules: LineRules, symbols: Column, dividers: Column,
               notices: Column) -> Column:
    """Whether a line is removed.

    ``symbols`` and ``dividers`` are the numbers of symbol characters and of menu
    separators in the whole text; where one is too small for any line to fail by it,
    the counts of the lines are not taken.  ``notices`` tells whether the text has any
    phrase or word of a notice.
    """
    n_words = F.size(F.split(F.trim(line), SPACE))
    shouts = (F.length(line) - F.length(F.replace(line, F.lit("!!"), F.lit("")))) / 2
    separators = _removed(line, SEPARATORS)
    punctuation = (
        (F.contains(line, F.lit("!!")) & (shouts > rules.max_shout_share * n_words))
        | ((symbols > 0) & (_removed(line, SYMBOLS) > rules.max_symbol_share * n_words)
           & (_removed(line, r"[|<>]+") < rules.min_separators))
    )
    navigation = ((dividers >= rules.min_separators) & (separators >= rules.min_separators)
                  & (separators > rules.max_separator_share * n_words))
    # one of the words alone makes a notice only where the line is no longer than a button's text
    signs = F.array_distinct(F.regexp_extract_all(F.lower(line), F.lit(_whole_words(NOTICE_WORDS))))
    boilerplate = notices & (F.length(line) <= rules.notice_chars) & (
        line.rlike(_whole_words(NOTICES)) | (F.size(signs) >= rules.min_notice_words)
        | ((F.size(signs) > 0) & (n_words <= rules.max_button_words)))
    return punctuation | navigation | boilerplate


def repeated_words(words: Column, grams: Column) -> Column:
    """Words inside 8-word windows that occur at least twice in the text, the first included.

    The windows are sorted by hash, so equal ones become neighbours, and the
    covered words are summed over the positions in order.
    """
    def repeated(pair: Column, i: Column, ordered: Column) -> Column:
        return ((F.get(ordered, i - 1)["g"] == pair["g"]).eqNullSafe(True)
                | (F.get(ordered, i + 1)["g"] == pair["g"]).eqNullSafe(True))

    def covered(ordered: Column) -> Column:
        at = F.sort_array(F.transform(F.filter(ordered, lambda p, i: repeated(p, i, ordered)), lambda p: p["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            at, start,
            lambda a, p: F.struct((a["n"] + WINDOW - F.greatest(a["end"] - p, F.lit(0))).alias("n"),
                                  (p + WINDOW).alias("end")),
            lambda a: a["n"])

    pairs = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    # an array of one element binds the sorted pairs once for every use inside the lambda
    once = F.get(F.transform(F.array(pairs), covered), F.lit(0))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(once)


def clean_lines(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Add ``line_quality``, a struct of counts, verdicts and the cleaned text, to each row.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (long), ``base_failed``, ``kept`` (boolean), ``text``
    (the lines that passed, joined by line breaks).

    A null or empty text has no words and fails.  Rows are judged one by one,
    so repeated rows give repeated results and an empty table an empty one.
    Columns of the input pass through unchanged; one already named
    ``line_quality`` is replaced, and names starting with ``_lq_`` are reserved.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    n = F.size("_lq_words")
    full = F.greatest(n - WINDOW + 1, F.lit(0))
    worded = F.filter("_lq_lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    lost = F.col("_lq_chars") - F.length(F.regexp_replace("_lq_text", SPACE, ""))
    failed = ((n < rules.min_words) | (100 * F.col("_lq_repeat") > rules.max_repeat_percent * n))
    return (
        docs
        .withColumns({"_lq_words": _words_of(body), "_lq_lines": F.split(body, "\n"),
                      "_lq_symbols": _removed(body, SYMBOLS), "_lq_dividers": _removed(body, SEPARATORS),
                      "_lq_notices": body.rlike(_whole_words(f"{NOTICES}|{NOTICE_WORDS}"))})
        .withColumn("_lq_grams", F.transform("_lq_words", lambda w: F.xxhash64(w)))
        .withColumn("_lq_grams", _joined("_lq_grams", 1))
        .withColumn("_lq_grams", _joined("_lq_grams", 2))
        .withColumns({"_lq_grams": F.slice(_joined("_lq_grams", 4), F.lit(1), full), "_lq_worded": worded,
                      "_lq_chars": F.aggregate("_lq_words", F.lit(0), lambda a, w: a + F.length(w))})
        .withColumns({"_lq_repeat": repeated_words(F.col("_lq_words"), F.col("_lq_grams")),
                      "_lq_text": F.array_join(F.filter(
                          "_lq_lines", lambda x: ~line_fails(x, rules, *(F.col(f"_lq_{c}") for c in (
                              "symbols", "dividers", "notices")))), "\n")})
        .drop("line_quality")
        # a generator of one row keeps later filters from being pushed below, which would repeat the work above
        .select("*", F.explode(F.array(F.struct(
            n.cast("long").alias("n_words"),
            F.col("_lq_chars").cast("long").alias("word_chars"),
            F.col("_lq_symbols").cast("long").alias("n_symbols"),
            (F.size("_lq_worded") - F.size(F.array_distinct("_lq_worded"))).cast("long").alias("n_dup_lines"),
            F.col("_lq_repeat").cast("long").alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & (lost <= rules.max_lost_share * F.col("_lq_chars"))).alias("kept"),
            F.col("_lq_text").alias("text")))).alias("line_quality"))
        .drop("_lq_words", "_lq_lines", "_lq_symbols", "_lq_dividers", "_lq_notices", "_lq_grams", "_lq_worded", "_lq_chars",
              "_lq_repeat", "_lq_text")
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of the line rules for every stored document."""
    docs = clean_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    return docs.select("doc_id", *(f"line_quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))
