"""Quality rules applied as a short-circuit cascade.

A document is kept if no rule rejects it, so the order of the rules changes only the cost. A trial on a sample
measures what each rule costs and rejects, and the rules that reject the most per second of work then go first.
"""

import operator
import string
import time
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct

from roadflow.llm.batches import make_text_udf
from roadflow.llm.columns import add_struct_fields
from roadflow.llm.words import WHITE_SPACE

MIN_WORDS = 20
REPEAT_WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class Document:
    """A UTF-8 text whose measures are computed when a rule first asks for them."""

    def __init__(self, text: bytes):
        self.text = text

    def count(self, characters: bytes) -> int:
        """How many of the text's bytes are among the given ones."""
        return len(self.text) - len(self.text.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        """The runs between ASCII white space."""
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The code points in words."""
        return len(self.text) - self.count(WHITE_SPACE + _CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        """The characters that are typical of markup and spam."""
        return self.count(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The lines that equal an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The words inside any window of eight that occurs more than once, its first occurrence included."""
        windows = zip(
            *(islice(self.words, skip, None) for skip in range(REPEAT_WINDOW_WORDS))
        )
        hashes = np.fromiter(map(hash, windows), np.int64)
        ordered = np.sort(hashes)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(repeated):
            return 0
        # Hashes only narrow the search; the windows themselves decide.
        starts = np.flatnonzero(np.isin(hashes, repeated))
        suspects = [
            b" ".join(self.words[start : start + REPEAT_WINDOW_WORDS])
            for start in starts.tolist()
        ]
        occurrences = Counter(suspects)
        starts = starts[[occurrences[window] > 1 for window in suspects]]
        return int(
            np.minimum(np.diff(starts, append=self.n_words), REPEAT_WINDOW_WORDS).sum()
        )


Rule = Callable[[Document], bool]


def too_short(doc: Document) -> bool:
    """Too few words to learn from."""
    return doc.n_words < MIN_WORDS


def repeated_passages(doc: Document) -> bool:
    """Much of the text repeats itself."""
    return 100 * doc.n_repeat_words > MAX_REPEATED_PERCENT * doc.n_words


def repeated_lines(doc: Document) -> bool:
    """Over half of the lines, and over 30% of the text, are copies of earlier lines."""
    if 2 * doc.n_dup_lines <= len(doc.lines):
        return False
    return sum(map(len, doc.lines)) - sum(map(len, set(doc.lines))) > 0.3 * len(
        doc.text
    )


def stuttering(doc: Document) -> bool:
    """Over 40% of the words repeat the word before them."""
    return (
        sum(map(operator.eq, doc.words, islice(doc.words, 1, None))) > 0.4 * doc.n_words
    )


def symbol_heavy(doc: Document) -> bool:
    """Over 4% of the characters are symbols, as in menus, markup and spam."""
    return doc.n_symbols > 0.04 * doc.word_chars


def shouting(doc: Document) -> bool:
    """Most characters are capitals."""
    return doc.count(string.ascii_uppercase.encode()) > 0.5 * doc.word_chars


def few_letters(doc: Document) -> bool:
    """Over 40% of the characters are digits or punctuation, as in logs and tables."""
    return (
        doc.count((string.digits + string.punctuation).encode()) > 0.4 * doc.word_chars
    )


def exclamatory(doc: Document) -> bool:
    """Over 10% of the characters are exclamation marks."""
    return doc.text.count(b"!") > 0.1 * doc.word_chars


def odd_word_length(doc: Document) -> bool:
    """Words average under 2 or over 20 characters, as in spaced-out letters and encoded data."""
    return not 2 * doc.n_words <= doc.word_chars <= 20 * doc.n_words


DEFAULT_RULES: tuple[Rule, ...] = (
    too_short,
    repeated_passages,
    repeated_lines,
    stuttering,
    symbol_heavy,
    shouting,
    few_letters,
    exclamatory,
    odd_word_length,
)


class Trial(NamedTuple):
    """The seconds that each rule took on a sample, and how many documents each combination of rules rejected."""

    seconds: list[float]
    rejections: dict[frozenset[int], int]


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    measures: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the named `Document` measures, all judged on the whole `text`.

    `rejected_by` names the first rule of the cascade that objected, or is null. Where several rules would object
    it can differ between runs, since the order rests on timings; `kept` never does. Null text counts as empty and
    is too short. Each row is judged alone, so repeated rows fare alike and an empty table stays empty. Nothing is
    shuffled.
    """
    cascade = [
        rules[place]
        for place in compute_cascade_order(profile_rules(docs, rules, sample_rows))
    ]

    def judge(text: bytes) -> tuple:
        doc = Document(text)
        objection = next((rule.__name__ for rule in cascade if rule(doc)), None)
        return (
            objection is None,
            objection,
            *(getattr(doc, measure) for measure in measures),
        )

    fields = ", ".join(
        [
            "kept boolean",
            "rejected_by string",
            *(f"{measure} bigint" for measure in measures),
        ]
    )
    return add_struct_fields(
        docs, make_text_udf(lambda texts: list(map(judge, texts)), fields)(col("text"))
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """The rows that no rule rejects, with their columns unchanged whatever their names. No rows give none."""
    return (
        apply_rules(docs.select(struct("*").alias("row"), "text"), rules)
        .filter("kept")
        .select("row.*")
    )


def profile_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int) -> Trial:
    """Run every rule on its own over about `sample_rows` documents, drawn from the whole table."""

    def timed(rule: Rule, text: bytes) -> tuple[bool, float]:
        began = time.perf_counter()
        return bool(rule(Document(text))), time.perf_counter() - began

    def run_all(texts: list[bytes]) -> list[tuple]:
        outcomes = [[timed(rule, text) for rule in rules] for text in texts]
        return [
            ([rejects for rejects, _ in row], [seconds for _, seconds in row])
            for row in outcomes
        ]

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    tried = add_struct_fields(
        sample,
        make_text_udf(run_all, "rejects array<boolean>, seconds array<double>")(
            col("text")
        ),
    )
    places = range(len(rules))
    costs = array(*(F.sum(col("seconds")[place]) for place in places))
    patterns = (
        tried.groupBy("rejects")
        .agg(F.count("*").alias("n_docs"), costs.alias("seconds"))
        .collect()
    )
    return Trial(
        [sum(pattern.seconds[place] for pattern in patterns) for place in places],
        {
            frozenset(
                place for place in places if pattern.rejects[place]
            ): pattern.n_docs
            for pattern in patterns
        },
    )


def compute_cascade_order(trial: Trial) -> list[int]:
    """Order rules by rejections per second, counting only the documents that earlier rules let through."""
    order: list[int] = []

    def merit(rule: int) -> tuple[float, float]:
        rejected = sum(
            n
            for objectors, n in trial.rejections.items()
            if rule in objectors and objectors.isdisjoint(order)
        )
        return rejected / max(trial.seconds[rule], 1e-9), -trial.seconds[rule]

    while waiting := [rule for rule in range(len(trial.seconds)) if rule not in order]:
        order.append(max(waiting, key=merit))
    return order
