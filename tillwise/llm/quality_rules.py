"""Quality rules learned as a decision list.

Every document gets a few statistics, all computed by Spark's own functions in
one pass over the text.  From labelled rows, sequential covering learns an
ordered list of rules such as ``symbol_share > 0.02 AND word_length > 7``: each
rule is grown test by test on one half of the labels, pruned on the other half,
and kept only if it is precise there; the rows that it covers leave the table
before the next rule is grown.  All counting is done by Spark aggregations over
binned statistics, so the driver only sees a few hundred counts a step.  The
list becomes one conditional expression, which any DataFrame with the
statistics can evaluate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import cut_lineage

BLANKS = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition counts.
WINDOW = 5
#: Labelled documents, at most, that rules are learned from, picked by a hash of their ids; they fit a broadcast.
LABELLED = 50_000
#: What the rules may test, mostly shares that do not depend on a text's length.
FEATURES = ("n_words", "word_length", "symbol_share", "dup_line_share", "repeat_word_share")


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five that occurs twice or more in the text.

    Windows are compared by 64-bit hashes.  A text without a repeated window
    is settled by counting distinct hashes; otherwise (hash, place) pairs are
    sorted, so the work stays n log n for any text.
    """
    hashes = F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
        lambda i: F.xxhash64(*(F.element_at(words, i + k) for k in range(WINDOW))))).otherwise(
            F.array().cast("array<bigint>"))

    def covered(places: Column) -> Column:
        # Each window adds its words up to where the next one begins.
        return F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda s, at: F.struct(
            (at + WINDOW).alias("end"), (s["n"] + F.least(F.lit(WINDOW), at + WINDOW - s["end"])).alias("n")))["n"]

    def places(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return let(ordered, lambda o: F.array_sort(F.transform(
            F.filter(o, lambda x, i: (x["h"] == F.get(o, i - 1)["h"]) | (x["h"] == F.get(o, i + 1)["h"])),
            lambda x: x["at"])))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
        covered(places(h))))


def text_statistics(docs: DataFrame, carried: str = "doc_id") -> DataFrame:
    """One column of ``docs`` and the statistics of every row; a null or blank text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    rows = docs.select(carried, F.array_remove(F.split(text, BLANKS), "").alias("words"), lines.alias("lines"),
                       F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"))
    counts = F.struct(F.size("words").cast("long").alias("n_words"),
                      F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
                      (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                      repeated_words(F.col("words")).cast("long").alias("n_repeat_words"), F.size("lines").alias("n_lines"))
    # Generated rows are computed once; plain columns would be repeated in each filter on them.
    out = rows.select(carried, F.inline(F.array(counts)))
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return out.select(
        carried, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("word_chars", "n_words").alias("word_length"), share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_word_share"))


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Test:
    """``feature > threshold`` or, if not ``above``, ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


def all_hold(rule: tuple[Test, ...]) -> Column:
    out = F.lit(True)
    for test in rule:
        out = out & test.holds()
    return out


def rejected_by(rules: list[tuple[Test, ...]]) -> Column:
    """The place (from 1) of the first rule that covers a row, or null: the list as one conditional."""
    out = F.lit(None).cast("int")
    for place, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(all_hold(rule), F.lit(place)).otherwise(out)
    return out


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_tests: int = 3, bins: int = 24,
                min_precision: float = 0.95, min_covered: int = 5) -> list[tuple[Test, ...]]:
    """Rules that single out the rows of ``labelled`` whose ``bad`` is true.

    ``labelled`` holds the features, ``bad`` (boolean) and ``fold`` (0 to grow
    rules on, 1 to prune and judge them).  A rule must reach ``min_precision``
    on both folds, so that good documents are left alone.  Without labels, or
    with labels of one kind only, the list is empty.
    """
    left = cut_lineage(labelled.select(*FEATURES, "bad", "fold"))
    cuts = left.agg(*(F.percentile_approx(F.when(F.col("bad") if half else ~F.col("bad"), F.col(f)),
                                          [i / bins for i in range(bins + 1)], 2000).alias(f"{f}_{half}")
                      for f in FEATURES for half in (0, 1))).first().asDict()
    thresholds = {f: sorted({*(cuts[f"{f}_0"] or ()), *(cuts[f"{f}_1"] or ())}) for f in FEATURES}
    rules: list[tuple[Test, ...]] = []
    while len(rules) < max_rules:
        rule = prune(grow(left, thresholds, max_tests, min_covered), left)
        if not rule or not is_precise(rule, left, min_precision, min_covered):
            break
        rules.append(rule)
        left = left.where(~all_hold(rule))
    return rules


def grow(rows: DataFrame, thresholds: dict[str, list[float]], max_tests: int, min_covered: int) -> tuple[Test, ...]:
    """Add the test with the greatest gain until the rule covers no good row of fold 0."""
    rule: tuple[Test, ...] = ()
    rows = rows.where("fold = 0")
    # One row for each feature and bin: the bin is the number of thresholds below the value.
    place = lambda f: F.size(F.filter(F.array(*map(F.lit, thresholds[f])), lambda t: F.col(f) > t))
    while len(rule) < max_tests:
        counts = (rows.where(all_hold(rule))
                  .select("bad", F.posexplode(F.array(*(place(f) for f in thresholds))).alias("feature", "bin"))
                  .groupBy("feature", "bin").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
                  .collect())
        if not counts:
            return rule
        names = list(thresholds)
        total_bad = sum(r.bad for r in counts if r.feature == 0)
        total_good = sum(r.good for r in counts if r.feature == 0)
        if not total_bad or not total_good:
            return rule
        best = (0.0, None)
        for f, name in enumerate(names):
            own = [r for r in counts if r.feature == f]
            for i, threshold in enumerate(thresholds[name]):
                bad = sum(r.bad for r in own if r.bin > i)
                good = sum(r.good for r in own if r.bin > i)
                for above, b, g in ((True, bad, good), (False, total_bad - bad, total_good - good)):
                    if b >= min_covered:
                        # Bad rows kept, times the rise of their (smoothed) share.
                        gain = b * ((b + 1) / (b + g + 2) - (total_bad + 1) / (total_bad + total_good + 2))
                        best = max(best, (gain, Test(name, above, threshold)), key=lambda x: x[0])
        if best[1] is None or best[1] in rule:
            return rule
        rule += (best[1],)
    return rule


def prune(rule: tuple[Test, ...], rows: DataFrame) -> tuple[Test, ...]:
    """Drop the last tests while that does not lower (bad - good) / covered on fold 1."""
    if not rule:
        return rule
    counts = rows.where("fold = 1").agg(*(F.count_if(all_hold(rule[:n]) & (F.col("bad") == b)).alias(f"{n}_{b}")
                                          for n in range(1, len(rule) + 1) for b in (True, False))).first()
    worth = lambda n: ((counts[f"{n}_True"] - counts[f"{n}_False"]) / max(1, counts[f"{n}_True"] + counts[f"{n}_False"]))
    return rule[:max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))]


def is_precise(rule: tuple[Test, ...], rows: DataFrame, min_precision: float, min_covered: int) -> bool:
    counts = {r.fold: r for r in rows.where(all_hold(rule)).groupBy("fold").agg(
        F.count_if("bad").alias("bad"), F.count(F.lit(1)).alias("n")).collect()}
    return (sum(r.bad for r in counts.values()) >= min_covered
            and all(r.bad >= min_precision * r.n for r in counts.values()))


def picked_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, quality`` (0 for bad, 1 for good) for at most ``LABELLED`` documents; other values are no labels."""
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)


def learn_from(seen: DataFrame, known: DataFrame) -> list[tuple[Test, ...]]:
    """Rules from the statistics of documents and their picked labels.

    Documents that fail the base checks need no rule, so none is learned from them.
    """
    return learn_rules(seen.where(~base_failed()).join(F.broadcast(known), "doc_id").withColumn("bad", F.col("quality") == 0)
                       .withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(2))))


def judged(seen: DataFrame, rules: list[tuple[Test, ...]]) -> DataFrame:
    """Add ``base_failed``, ``rule`` (place of the rule that rejects a document, or null) and ``kept``."""
    return (seen.withColumn("base_failed", base_failed())
            .withColumn("rule", F.when(~F.col("base_failed"), rejected_by(rules)))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics, ``base_failed``, ``rule`` and ``kept`` of every row of ``docs``.

    Null and blank texts have no words and fail the base checks.  Repeated rows
    are judged alike; extra columns are ignored.
    """
    seen = cut_lineage(text_statistics(docs))
    return judged(seen, learn_from(seen, picked_labels(labels)))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the base checks and the rules keep, with all their columns."""
    known = cut_lineage(picked_labels(labels))
    # The labelled texts are found by a broadcast of their ids, so no text is shuffled.
    rules = learn_from(text_statistics(docs.join(F.broadcast(known), "doc_id", "left_semi")), known)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return judged(text_statistics(rows, "row"), rules).where("kept").select("row.*")
