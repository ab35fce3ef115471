"""Quality rules kept as a ledger of failure bits, to which versioned policies are applied.

``ledger`` measures every text once and sets one bit for each rule that it fails. A policy is
a mask of rules; whether a document stays, and what each rule costs, then follow from the bits
alone, without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tables import matched, saved

#: Rule names and the condition under which a document fails, over the ledger's measurements.
#: A rule's bit is its place in this list; new rules go to the end, so that stored bits stay valid.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "10 * n_upper > 7 * n_letters",
    "long_words": "word_chars > 20 * n_words",
    "few_letters": "2 * n_letters < word_chars",
    "stuttering": "5 * n_stutters > n_words",
}

#: Versions of the policy: the rules that reject a document.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: (
        "few_words", "repeated_words", "many_symbols", "repeated_lines", "shouting", "long_words", "few_letters",
    ),
    3: tuple(RULES),
}

_WHITE = " \t\n\x0b\f\r"
_WINDOW = 5


def bits(rules: tuple[str, ...]) -> int:
    """The mask of the rules named."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _covered(places: Column) -> Column:
    """How many words lie in windows that start at ``places``, which ascend."""
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        places,
        none,
        lambda seen, i: F.struct(
            (seen.n + i + _WINDOW - F.greatest(seen.end, i)).alias("n"), (i + _WINDOW).alias("end")
        ),
    ).n


def ledger(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its measurements and ``failed_rules``, a bit for each rule.

    The ledger is stored when it is made, so that policies read a few numbers for each text and
    never measure one again. Takes ``doc_id`` and ``text`` and returns one row per row, repeated
    rows included, with ``text_key``, a hash of the text; a null text counts as empty. Words are
    runs of characters other than space and the control characters 9 to 13. A line counts if it
    has a word, and repeats if it equals an earlier one. A word repeats if it lies in a window of
    five words that the text holds twice or more, and stutters if it equals the word before it.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        _without(F.col("text"), _WHITE).cast("long").alias("word_chars"),
        (F.length("text") - _without(F.col("text"), "#*$%&|<>")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"[^\p{L}]+", "")).cast("long").alias("n_letters"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
        F.filter(F.split("text", "\n"), lambda line: _without(line, _WHITE) > 0).alias("lines"),
        F.array_remove(F.split(F.translate("text", _WHITE, " " * len(_WHITE)), " "), "").alias("words"),
    )
    n = F.size("words")
    starts = F.when(n >= _WINDOW, F.sequence(F.lit(1), n - _WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    measured = measured.select(
        "*",
        n.cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda word, i: word == F.get("words", i - 1))).cast("long").alias("n_stutters"),
        F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, _WINDOW))).alias("windows"),
    )
    # Only texts that repeat a window at all are worth sorting; equal windows are then neighbours.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    numbered = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    measured = measured.select("*", F.when(repeats, F.array_sort(numbered)).alias("ordered"))
    again = F.filter(
        "ordered", lambda w, k: (w.h == F.get("ordered", k - 1).h) | (w.h == F.get("ordered", k + 1).h)
    )
    measured = measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_letters", "n_upper", "n_lines", "n_dup_lines",
        "n_stutters", "text_key",
        F.coalesce(_covered(F.array_sort(again.i)), F.lit(0)).cast("long").alias("n_repeat_words"),
    )
    failed = sum(F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values()))
    return saved(measured.withColumn("failed_rules", failed.cast("long")), "quality-ledger")


def passes(policy: int) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("failed_rules").bitwiseAND(F.lit(bits(POLICIES[policy])).cast("long")) == 0


def ablation(ledger_rows: DataFrame, policy: int) -> DataFrame:
    """What each rule of a policy rejects: ``rule, n_failed, n_only``.

    ``n_only`` counts the documents that would stay if the rule alone were dropped. Rows are
    first counted by their bits, of which there are few, whatever the number of documents.
    """
    mask = bits(POLICIES[policy])
    patterns = ledger_rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")).alias("failed")).count()
    each = [F.struct(F.lit(r).alias("rule"), F.lit(bits((r,))).cast("long").alias("bit")) for r in POLICIES[policy]]
    rules = F.explode(F.array(*each)).alias("r")
    fails = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("failed", "count", rules)
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(fails, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"),
        )
    )


def judged(docs: DataFrame, policy: int = 3) -> DataFrame:
    """The ledger with ``base_failed`` (version 1 rejects) and ``kept`` (``policy`` and version 1 accept)."""
    return ledger(docs).withColumn("base_failed", ~passes(1)).withColumn("kept", passes(1) & passes(policy))


def accepted(docs: DataFrame, policy: int = 3) -> DataFrame:
    """The rows of ``docs`` that version 1 and ``policy`` both accept, with all their columns."""
    rejected = ledger(docs).where(~(passes(1) & passes(policy))).select("doc_id", "text_key")
    return matched(docs, rejected, "left_anti").select("row.*")
