"""Quality rules: a table of thresholds on text measures, compiled into one projection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import WORD_BREAKS, let, words

SYMBOLS = "#*$%&|<>"

#: Languages whose stop words are known, and their frequent function words.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the and of to in that is was for it with as on by at from this "
    "der die das und ist in zu den mit von für auf ein eine nicht im sich "
    "le la les de des et est un une que dans pour sur par en au "
    "el los las del y que no una por con para se su es"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``measure`` lies between ``least`` and ``most`` (None: no bound)."""

    name: str
    measure: Callable[[dict[str, Column]], Column]
    least: float | None = None
    most: float | None = None

    def holds(self, measures: dict[str, Column]) -> Column:
        value = self.measure(measures)
        bounds = [value >= self.least] * (self.least is not None) + [value <= self.most] * (self.most is not None)
        return F.coalesce(reduce(Column.__and__, bounds, F.lit(True)), F.lit(False))


#: Every text must hold these before the rules below are asked.
BASE_RULES = (
    Rule("enough_words", lambda m: m["n_words"], least=50),
    Rule("few_repeats", lambda m: 100 * m["n_repeat_words"] - 50 * m["n_words"], most=0),
)

RULES = (
    Rule("word_length", lambda m: F.try_divide(m["word_chars"], m["n_words"]), least=2, most=15),
    Rule("symbols_per_word", lambda m: F.try_divide(m["n_symbols"], m["n_words"]), most=0.3),
    Rule("stop_word_share", lambda m: F.when(m["has_stop_words"], F.try_divide(m["n_stop_words"], m["n_words"])).otherwise(1), least=0.02),
    Rule("repeated_line_share", lambda m: F.try_divide(m["n_dup_lines"], m["n_lines"]), most=0.4),
)


def _repeated_words(found: Column) -> Column:
    """Words inside three-word windows that come up twice or more in the text.

    Each window is one number: a hash above, its position in the low bits.  Sorting brings equal
    windows together, so the work grows as the text's length and not as its square.
    """

    def by_bits(bits: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(found) - 3),
            lambda i: F.call_function("shiftleft", F.xxhash64(found[i], found[i + 1], found[i + 2]), bits).bitwiseOR(
                i.cast("long")
            ),
        )
        same = lambda a, b: F.coalesce(F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0, F.lit(False))
        repeated = lambda ordered: F.filter(
            ordered, lambda x, k: same(x, F.get(ordered, k - 1)) | same(x, F.get(ordered, k + 1))
        )
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        covered = lambda x: F.transform(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda k: x.bitwiseAND(low) + k)
        return F.size(F.array_distinct(F.flatten(F.transform(let(F.sort_array(windows), repeated), covered))))

    bits = F.ceil(F.log2(F.size(found) + 1)).cast("int")
    return F.when(F.size(found) < 3, 0).otherwise(let(bits, by_bits))


def measures(text: Column) -> Column:
    """All measures of one text as a struct of longs; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    without = lambda chars: F.char_length(text) - F.char_length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    by_words = lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"),
        _repeated_words(found).cast("long").alias("n_repeat_words"),
        F.size(F.filter(found, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )
    by_lines = lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
    )
    return F.struct(
        let(words(text), by_words).alias("words"),
        let(lines, by_lines).alias("lines"),
        (F.char_length(text) - without(WORD_BREAKS)).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
    )


def judge(docs: DataFrame, text: str = "text", key: str = "doc_id", base: Sequence[Rule] = BASE_RULES,
          rules: Sequence[Rule] = RULES, lang: str = "lang") -> DataFrame:
    """Measures and verdict of every text.

    Returns ``key``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, and failed_rules: the names of all rules that the text breaks.  Null and empty texts
    have no words and fail; repeated rows are judged alike.  Texts whose ``lang`` has no list of
    stop words needn't have any; those without a language, or all if there is no such column, must.
    Other columns are ignored.
    """
    language = F.regexp_extract(F.lower(F.trim(lang)), "^[a-z]*", 0) if lang in docs.columns else F.lit(None)
    has_stop_words = F.coalesce(language.isin("", *STOP_WORD_LANGUAGES), F.lit(True))
    measured = docs.select(F.col(key), measures(F.col(text).cast("string")).alias("m"), has_stop_words.alias("_has_stop_words"))
    m = {n: F.col(f"m.{at}{n}") for at, names in (
        ("words.", ("n_words", "n_repeat_words", "n_stop_words")), ("lines.", ("n_lines", "n_dup_lines")), ("", ("word_chars", "n_symbols"))
    ) for n in names} | {"has_stop_words": F.col("_has_stop_words")}
    failed = lambda some: F.filter(
        F.array(*[F.when(~r.holds(m), F.lit(r.name)) for r in some]), lambda name: name.isNotNull()
    )
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select(
        key,
        *[m[n].alias(n) for n in shown],
        (F.size(failed(base)) > 0).alias("base_failed"),
        (F.size(failed([*base, *rules])) == 0).alias("kept"),
        failed([*base, *rules]).alias("failed_rules"),
    )
