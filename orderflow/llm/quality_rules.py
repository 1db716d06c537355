"""Filter documents by learned quality rules.

The rules form a decision list. Sequential covering learns it from labelled
statistics: grow a conjunction of thresholds until it covers bad documents
only, prune it on rows it has not seen, set aside what it covers, and go on.
The list is applied as one ordered conditional expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.shared import BLANKS, stored, words

SYMBOLS = "#*$%&|<>"
CUTS = 24


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def repeated_words(text_words: Column) -> Column:
    """How many words stand in a run of three that occurs twice or more in the
    text, the first occurrence included. Runs are compared by 64-bit hashes,
    sorted so that equal ones meet."""

    def covered(runs: Column) -> Column:
        def repeats(run: Column, i: Column) -> Column:
            beside = [F.get(runs, i + step).getField("hash") == run.getField("hash") for step in (-1, 1)]
            return F.coalesce(beside[0], F.lit(False)) | F.coalesce(beside[1], F.lit(False))

        places = F.transform(F.filter(runs, repeats), lambda r: F.sequence(r.getField("place"), r.getField("place") + 2))
        return F.size(F.array_distinct(F.flatten(places)))

    def count(tokens: Column) -> Column:
        def run(word: Column, i: Column) -> Column:
            return F.xxhash64(word, F.get(tokens, i + 1), F.get(tokens, i + 2))

        def from_hashes(hashes: Column) -> Column:
            runs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
            return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(F.sort_array(runs), covered))

        return F.when(F.size(tokens) < 4, 0).otherwise(_let(F.transform(F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))), run), from_hashes))

    return _let(text_words, count)


def text_statistics(documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the statistics of every whole text; zeros for
    NULL."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    characters = F.char_length(text)
    return documents.select(
        *keep,
        F.size(words(F.col("text"))).cast("long").alias("n_words"),
        _without(text, BLANKS).cast("long").alias("word_chars"),
        (characters - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(words(F.col("text"))).cast("long").alias("n_repeat_words"),
        (characters - _without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long").alias("n_capitals"),
        (characters - _without(text, "!?")).cast("long").alias("n_exclaims"),
    )


def measures() -> dict[str, Column]:
    """What the rules may test: the statistics relative to the text's size."""
    per_word, per_character = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "word_length": F.col("word_chars") / per_word,
        "symbols_per_word": F.col("n_symbols") / per_word,
        "duplicate_lines_per_word": F.col("n_dup_lines") / per_word,
        "repeated_share": F.col("n_repeat_words") / per_word,
        "capital_share": F.col("n_capitals") / per_character,
        "exclaims_per_word": F.col("n_exclaims") / per_word,
    }


@dataclass(frozen=True)
class Condition:
    """``measure`` above (or not above) ``threshold``."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = measures()[self.measure]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def rule_column(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in rule], F.lit(True))


def base_failed() -> Column:
    """Too short, or more than half of it repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def verdict(rules: list[Rule]) -> Column:
    """The decision list: the first rule that holds rejects the document."""
    kept = F.when(base_failed(), False)
    for rule in rules:
        kept = kept.when(rule_column(rule), False)
    return kept.otherwise(True)


def learn_rules(
    labelled: DataFrame, most_rules: int = 6, most_conditions: int = 3, precision: float = 0.95, most_rows: int = 20_000
) -> list[Rule]:
    """Learn rules that find quality 0 in rows of statistics with ``doc_id``
    and ``quality``, about ``most_rows`` of them at most, chosen by a hash.

    A rule is kept if, on the third of the rows held back for pruning, at
    least ``precision`` of what it rejects is bad. Learning ends with the
    first rule that isn't. No labelled rows give no rules."""
    labelled = labelled.filter("quality is not null").filter(~base_failed())
    turn = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    sample = labelled.filter(turn < most_rows / max(labelled.count(), 1))
    hold_back = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("prune")), F.lit(3)) == 0
    rows = stored(
        sample.withColumn("bad", (F.col("quality") == 0).cast("long")).withColumn("pruning", hold_back).drop("doc_id", "quality"),
        "quality-labelled",
    )
    names = list(measures())
    grid = [n / CUTS for n in range(1, CUTS)]
    found = rows.filter("not pruning").agg(
        *[F.percentile_approx(F.when(F.col("bad") == bad, measures()[m]), grid, 2000).alias(f"{m}_{bad}") for m in names for bad in (0, 1)]
    ).first()
    cuts = {m: sorted({*(found[f"{m}_0"] or []), *(found[f"{m}_1"] or [])}) for m in names}
    if not any(cuts.values()):
        return []
    rules: list[Rule] = []
    while len(rules) < most_rules:
        left = rows.filter(~reduce(lambda a, b: a | b, map(rule_column, rules), F.lit(False)))
        rule = _prune(left.filter("pruning"), _grow(left.filter("not pruning"), cuts, most_conditions), precision)
        if not rule:
            break
        rules.append(rule)
    return rules


def _grow(rows: DataFrame, cuts: dict[str, list[float]], most_conditions: int) -> Rule:
    """Add the condition with the greatest gain until only bad rows are left.
    One pass counts good and bad rows between all thresholds of all measures."""

    def bin_of(measure: str) -> Column:
        value = measures()[measure]
        below = F.filter(F.array(*map(F.lit, cuts[measure])), lambda cut: cut < value)
        return F.struct(F.lit(measure).alias("measure"), F.size(below).alias("bin"))

    rule: Rule = ()
    bins = F.array(*[bin_of(m) for m in cuts if cuts[m]])
    while len(rule) < most_conditions:
        counts = (
            rows.filter(rule_column(rule))
            .select("bad", F.explode(bins).alias("b"))
            .groupBy("b.measure", "b.bin")
            .agg(F.sum("bad").alias("bad"), F.count("*").alias("all"))
            .collect()
        )
        by_measure = {m: {r["bin"]: (r["bad"], r["all"]) for r in counts if r["measure"] == m} for m in cuts}
        bad, total = (sum(x[i] for x in next(iter(by_measure.values()), {}).values()) for i in (0, 1))
        if not bad or bad == total:
            break
        best, chosen = 0.0, None
        for m, bins_of in by_measure.items():
            low_bad = low_all = 0
            for i, cut in enumerate(cuts[m]):
                low_bad, low_all = low_bad + bins_of.get(i, (0, 0))[0], low_all + bins_of.get(i, (0, 0))[1]
                for above, b, n in ((False, low_bad, low_all), (True, bad - low_bad, total - low_all)):
                    # Bad rows kept, times the rise of their share: covers much and errs little.
                    gain = b * ((b / n) - bad / total) if n else 0
                    if gain > best:
                        # Halfway to the next threshold on the bad side: near misses stay.
                        beside = cuts[m][min(max(i + (1 if above else -1), 0), len(cuts[m]) - 1)]
                        best, chosen = gain, Condition(m, above, (cut + beside) / 2)
        if chosen is None:
            break
        rule = (*rule, chosen)
    return rule


def _prune(rows: DataFrame, rule: Rule, precision: float) -> Rule:
    """The shortest beginning of ``rule`` that is precise enough on ``rows``."""
    if not rule:
        return ()
    beginnings = [rule[: n + 1] for n in range(len(rule))]
    sums = rows.agg(
        *[F.coalesce(F.sum(F.when(rule_column(r), x)), F.lit(0)).alias(f"{n}_{i}") for n, r in enumerate(beginnings) for i, x in enumerate((F.col("bad"), F.lit(1)))]
    ).first()
    return next((r for n, r in enumerate(beginnings) if sums[f"{n}_1"] and sums[f"{n}_0"] >= precision * sums[f"{n}_1"]), ())
