"""Reject low-quality documents by a cascade of rules.

Rules differ in what they cost and in how many documents they reject.  Both are measured on
a sample, as the rules will run: on documents that meet the basic requirements, with the basic
counts at hand.  The rules then run in the order of rejections per second, and each one only
sees the documents that all earlier ones let pass.  A document is kept if no rule rejects it, so
the order changes the time a run takes, never its verdicts.

Null and empty texts have no words, fail the basic requirements and are not kept.  Texts of any
length are counted whole, repeated documents are judged alike, one by one, and no documents give
no rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import _parse_datatype_string

from starforge.llm.text_arrays import slices
from starforge.llm.text_columns import add_text_columns, map_record_batches
from starforge.llm.text_measures import DIGITS, SHOUTS, UPPER, Measures
from starforge.session import read_input

#: Documents on which the rules' costs and rejections are measured, and the tasks that read them, each the first of its part.
SAMPLE_DOCUMENTS, SAMPLE_TASKS = 2000, 8


@dataclass(frozen=True)
class Rule:
    """rejects returns True for each text that the rule rejects."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


RULES = (
    Rule("symbols between the words", lambda m: m.n_symbols > 0.2 * m.n_words),
    Rule("mostly capitals", lambda m: m.count(UPPER) > 0.3 * m.word_chars),
    Rule("exclamation after exclamation", lambda m: m.count(SHOUTS) > 0.5 * m.n_words),
    Rule("mostly digits", lambda m: m.count(DIGITS) > 0.5 * m.word_chars),
    Rule("words too short or too long", lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words)),
    Rule("mostly repeated lines", lambda m: m.n_dup_lines > 0.6 * m.n_lines),
)


def basic_counts(m: Measures) -> list[np.ndarray]:
    return [m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, m.n_lines]


def fails_basics(m: Measures) -> np.ndarray:
    """Fewer than 50 words, or over half of them in runs of three words that come again."""
    return (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)


def rule_trials(documents: DataFrame, rules: tuple[Rule, ...], sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(rule, seconds, rejected, passed, seen): what each task measured on its first documents, sample / SAMPLE_TASKS at most.

    Taking the first rows of the result runs a few tasks only.
    """
    most = max(1, sample // SAMPLE_TASKS)

    def run(batches):
        seconds, rejected, passed, seen = np.zeros(len(rules)), np.zeros(len(rules), int), 0, 0
        for batch in batches:
            for _, _, texts in slices(batch.column(0)[:most - seen]):
                m = Measures(texts)
                basic_counts(m)
                kept = ~fails_basics(m)
                seen, passed = seen + len(texts), passed + int(kept.sum())
                for i, rule in enumerate(rules):
                    rest = m.narrowed(kept)
                    began = time.perf_counter()
                    rejected[i] += rule.rejects(rest).sum()
                    seconds[i] += time.perf_counter() - began
            if seen >= most:
                break
        if seen:
            yield pa.RecordBatch.from_pylist([{"rule": rule.name, "seconds": float(t), "rejected": int(r), "passed": passed, "seen": seen}
                                              for rule, t, r in zip(rules, seconds, rejected)])

    return map_record_batches(documents.select("text"), run, _parse_datatype_string("rule string, seconds double, rejected long, passed long, seen long"))


def measured_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE_DOCUMENTS) -> dict[str, tuple[float, float]]:
    """Seconds per document and share of rejected documents of each rule, among those that meet the basic requirements."""
    total = {}
    for r in rule_trials(documents, rules, sample).take(SAMPLE_TASKS * len(rules)):
        total[r.rule] = total.get(r.rule, 0) + np.array([r.seconds, r.rejected, r.passed])
    return {name: (seconds / passed, rejected / passed) for name, (seconds, rejected, passed) in total.items() if passed}


def in_best_order(rules: tuple[Rule, ...], measured: dict[str, tuple[float, float]]) -> list[Rule]:
    """Most rejections per second first; rules without a measurement last, as they came."""
    def gain(rule: Rule) -> float:
        seconds, share = measured.get(rule.name, (1.0, 0.0))
        return share / max(seconds, 1e-12)
    return sorted(rules, key=gain, reverse=True)


def judge_documents(documents: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Add the basic counts of each text, base_failed and kept."""
    ordered = in_best_order(rules, measured_rules(documents, rules, sample))

    def compute(texts):
        m = Measures(texts)
        counts = basic_counts(m)[:-1]
        failed = fails_basics(m)
        kept = ~failed
        left = np.flatnonzero(kept)
        rest = m.narrowed(kept)
        for rule in ordered:
            if not left.size:
                break
            if (rejected := rule.rejects(rest)).any():
                kept[left[rejected]] = False
                left, rest = left[~rejected], rest.narrowed(~rejected)
        return [*counts, failed, kept]

    return add_text_columns(documents, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                                       "base_failed boolean, kept boolean", compute)


def run_quality_rules(spark, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    return judge_documents(read_input(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
