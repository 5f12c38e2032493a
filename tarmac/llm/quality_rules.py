"""Line-first quality rules: clean a text line by line, then judge what is left.

Every line is tested for symbol-heavy punctuation, navigation and boilerplate.
Failing lines are removed; a document that loses too many of its words to
them, is too short or mostly repeats itself is rejected. Everything is a
column expression, so the rules run inside Spark's JVM without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
SPACES = " \t\n\x0b\f\r"
#: Any mark that the two rules on marks count; most lines hold none and are spared the counting.
MARK = r"[#*$%&<>|»›•·]|!!"
#: A word that ends in marks prose doesn't end in, such as `word###` or `WORD!!`. Marks alone, as before a heading or a list item, are no word.
MARKED_WORD = r"[^\x20\x09-\x0D#*$%&<>!][#*$%&<>!]*(?:[#*$%&<>]|!!)(?=[\x20\x09-\x0D]|$)"
#: Separators of link bars: a mark standing alone between words.
SEPARATOR = r"(?<=[\x20\x09-\x0D])[|»›>•·](?=[\x20\x09-\x0D])"
#: What begins a quote or a list item: marks there separate nothing.
LINE_START = r"^[\x20\x09-\x0D>]*[|»›•·]?"
#: Phrases of notices, by language.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|released under the|licensed under the|privacy policy|terms of (?:use|service)"
    r"|cookie policy|accept (?:all )?cookies|enable javascript|skip to (?:main )?content|subscribe to our newsletter"
    r"|alle rechte vorbehalten|datenschutzerklärung|nutzungsbedingungen|cookies akzeptieren"
    r"|tous droits réservés|politique de confidentialité|mentions légales|accepter les cookies"
    r"|todos los derechos reservados|política de privacidad|términos de uso|aceptar (?:las )?cookies)\b"
)
#: A menu entry: one to three words that neither begin like a list item nor end like a sentence.
ENTRY = r"^[\x20\x09-\x0D]*(?![-*#>|»›•·+–—\d])[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+[^\x20\x09-\x0D]+){0,2}(?<![.,;:!?…\"'»”)。！？])[\x20\x09-\x0D]*$"


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's or a text's words.

    One phrase makes boilerplate of a line of up to `phrase_words` words; a longer line is prose
    that mentions it. `menu_lines` menu entries in a row, without other lines between them, are navigation.
    """

    marked_share: float = 0.3
    separator_share: float = 0.2
    phrase_words: int = 30
    menu_lines: int = 5
    lost_share: float = 0.3
    least_words: int = 50
    repeated_share: float = 0.5


def clean_by_line(docs: DataFrame, text: str = "text", rules: LineRules = LineRules(), into: str = "quality") -> DataFrame:
    """All columns of `docs` and a struct `into` with counts, verdict and cleaned text.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_lost_words (long), base_failed, kept (boolean) and cleaned (string: the
    lines that pass). A null text counts as empty, has no words and is
    rejected. A column of `docs` named like `into` is replaced. Rows are
    judged one by one, so repeated rows get equal results.
    """
    body = F.coalesce(F.col(f"row.`{text}`"), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE}+"))
    split_up = docs.select(F.struct("*").alias("row")).select(
        "row", words.alias("words"), F.split(body, "\n").alias("lines"), body.alias("body")
    ).withColumn("entries", F.transform("lines", lambda line: line.rlike(ENTRY)))
    judged = split_up.select(
        "row",
        "words",
        "body",
        F.filter("lines", lambda line: line.rlike(WORD)).alias("full_lines"),
        F.transform(
            "lines",
            lambda line, i: F.struct(
                line.alias("line"), F.when(_fails(line, rules) | _in_menu("entries", i, rules.menu_lines), _count(line, WORD)).alias("lost")
            ),
        ).alias("lines"),
        F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))).alias("windows"),
    )
    n_words = F.size("words").cast("long")
    counted = judged.select(
        "row",
        n_words.alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("body", SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.slice("windows", 1, F.greatest(F.size("words") - 2, F.lit(0)))).alias("n_repeat_words"),
        F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + F.coalesce(x["lost"], F.lit(0))).alias("n_lost_words"),
        F.array_join(F.transform(F.filter("lines", lambda x: x["lost"].isNull()), lambda x: x["line"]), "\n").alias("cleaned"),
    )
    base_failed = (F.col("n_words") < rules.least_words) | (F.col("n_repeat_words") > rules.repeated_share * F.col("n_words"))
    kept = ~base_failed & (F.col("n_lost_words") <= rules.lost_share * F.col("n_words"))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words"]
    verdict = F.struct(*fields, base_failed.alias("base_failed"), kept.alias("kept"), "cleaned")
    # explode() over one element: a later filter on the verdict stays above it, and the rules run once.
    return counted.select(*[F.col(f"row.`{c}`") for c in docs.columns if c != into], F.explode(F.array(verdict)).alias(into))


def _count(line: Column, pattern: str) -> Column:
    return F.regexp_count(line, F.lit(pattern)).cast("long")


def _fails(line: Column, rules: LineRules) -> Column:
    """Whether a line breaks the punctuation, the navigation or the boilerplate rule."""
    n_words = _count(line, WORD)
    many_marks = (_count(line, MARKED_WORD) > rules.marked_share * n_words) | (
        _count(F.regexp_replace(line, LINE_START, ""), SEPARATOR) > rules.separator_share * n_words
    )
    return (line.rlike(MARK) & many_marks) | (line.rlike(BOILERPLATE) & (_count(line, BOILERPLATE) * rules.phrase_words >= n_words))


def _in_menu(entries: str, i: Column, length: int) -> Column:
    """Whether line `i` belongs to `length` menu entries in a row."""
    steps = F.sequence(F.lit(0), F.lit(length - 1))
    whole = F.exists(steps, lambda back: F.forall(steps, lambda on: F.coalesce(F.get(entries, i - back + on), F.lit(False))))
    return F.get(entries, i) & whole


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice.

    Windows are compared by 64-bit hashes. Sorting them with their positions
    brings equal ones together, and only texts that have equal ones are sorted.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # transform() over a one-element array names the sorted array, so that it is computed once.
    twice = F.flatten(
        F.transform(
            F.array(placed),
            lambda s: F.filter(s, lambda x, j: F.coalesce((F.get(s, j - 1)["h"] == x["h"]), F.lit(False))
                               | F.coalesce((F.get(s, j + 1)["h"] == x["h"]), F.lit(False))),
        )
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(0).cast("long")
