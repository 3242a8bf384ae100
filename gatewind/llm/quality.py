"""Heuristic quality rules, kept in a ledger of measurements and failure bits.

`build_ledger` reads each text once. Everything else needs only the ledger, which is about a
hundredth of the corpus: a policy is a bit mask, so changing or comparing policies and asking what
each rule costs never touch a text again. All of it is built-in expressions.

The thresholds follow Rae et al., "Scaling language models", 2021, and Penedo et al., "The FineWeb
datasets", 2024, loosened where those assume English or long documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    struct,
    when,
)

from gatewind.llm.columns import ID, TEXT, let, with_struct_fields
from gatewind.sources.files import materialize

FAILURE_BITS = "failure_bits"

# When each rule fails. Its place here is its bit in stored ledgers, so only add at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "broken_encoding": "100 * n_unreadable > word_chars",
    "short_text": "n_words < 50",
    "huge_text": "n_words > 100000",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
}

RULE_BITS = {name: 1 << place for place, name in enumerate(RULES)}

_WINDOW_WORDS = 5
_WHITESPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class Policy:
    """Drops a document that fails a `hard` rule, or more than `tolerance` of the `soft` ones."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, bits: Column) -> Column:
        hard, soft = (
            bits.bitwiseAND(rules_to_mask(rules)) for rules in (self.hard, self.soft)
        )
        return (hard == 0) & (bit_count(soft) <= self.tolerance)


MINIMAL = Policy(1, ("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    2,
    (
        *MINIMAL.hard,
        "repeated_lines",
        "many_symbols",
        "few_letters",
        "shouting",
        "broken_encoding",
    ),
    ("short_words", "long_words", "short_text", "huge_text", "unfinished_lines"),
    tolerance=1,
)
STRICT = Policy(3, STANDARD.hard + STANDARD.soft)


def rules_to_mask(rules: Sequence[str]) -> int:
    return sum(RULE_BITS[name] for name in set(rules))


def build_ledger(
    docs: DataFrame,
    path: str | None = None,
    *,
    keep: Sequence[str] = (ID,),
    text_column: str = TEXT,
) -> DataFrame:
    """Measure every text, evaluate every rule, store the outcome and read it back.

    The ledger is Parquet at `path`, which must be new, or else lasts as long as the application. It
    has a row for each input row, repeated or not, with the `keep` columns as they are, these
    measurements and `failure_bits`. A kept column gives way to a measurement of the same name.

    Words are split at ASCII white space and lines at line feeds; lines without a word don't count.

    - `n_words`, and `word_chars`, their code points
    - `n_symbols` (any of `#*$%&|<>`), `n_letters`, `n_capitals`, and `n_unreadable` (U+FFFD)
    - `n_lines`, `n_dup_lines` (equal to an earlier one) and `n_finished_lines` (ending a sentence)
    - `n_repeat_words`: words in five-word windows that the text has twice or more

    A null or empty text measures zero throughout. A long one is measured whole, in n log n time.
    """
    text = coalesce(text_column, lit(""))
    texts = docs.select(struct(*keep).alias("keep"), text.alias(TEXT))
    measured = texts.select("keep", expr(_metrics_sql()).alias("measured"))
    bits = " | ".join(
        f"if({test}, {RULE_BITS[name]}L, 0L)" for name, test in RULES.items()
    )
    names = [*measured.schema["measured"].dataType.names, FAILURE_BITS]
    kept = [col("keep")[name].alias(name) for name in keep if name.lower() not in names]
    ledger = measured.select(*kept, "measured.*").withColumn(FAILURE_BITS, expr(bits))
    if path is None:
        return materialize(ledger)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the verdict `kept` and the `policy_version` that gave it, in place of earlier ones."""
    kept = policy.keeps(col(FAILURE_BITS))
    version = lit(policy.version)
    return with_struct_fields(
        ledger, struct(kept.alias("kept"), version.alias("policy_version"))
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = STANDARD, by: Sequence[str] = ()
) -> DataFrame:
    """What each rule does under a policy, overall or for each value of some ledger columns.

    `docs_failing` fail the rule. `docs_regained`, with their `words_regained`, would be kept
    without it, and `docs_lost_if_hard` would go if it were a hard rule. An empty ledger gives no
    rows.
    """
    rules = create_map(*(lit(part) for rule in RULE_BITS.items() for part in rule))
    bits = col(FAILURE_BITS)
    bit = col("bit").cast("long")
    fails = bits.bitwiseAND(bit) != 0
    kept = policy.keeps(bits)
    regained = ~kept & policy.keeps(bits.bitwiseAND(bitwise_not(bit)))
    return (
        _aggregate_failure_patterns(ledger, by)
        .select("*", explode(rules).alias("rule", "bit"))
        .groupBy("group", "rule")
        .agg(
            _sum_if("docs", fails).alias("docs_failing"),
            _sum_if("docs", regained).alias("docs_regained"),
            _sum_if("words", regained).alias("words_regained"),
            _sum_if("docs", kept & fails).alias("docs_lost_if_hard"),
        )
        .selectExpr("group.*", "* EXCEPT (group)")
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """For each pair of verdicts: its `docs`, their `words`, and the rules that any or all fail."""
    bits = col(FAILURE_BITS)
    return (
        _aggregate_failure_patterns(ledger, ())
        .groupBy(
            old.keeps(bits).alias("kept_before"), new.keeps(bits).alias("kept_after")
        )
        .agg(
            F.sum("docs").alias("docs"),
            F.sum("words").alias("words"),
            bit_or(bits).alias("failed_by_any"),
            bit_and(bits).alias("failed_by_all"),
        )
    )


def _aggregate_failure_patterns(ledger: DataFrame, by: Sequence[str]) -> DataFrame:
    """Totals for each pattern of failures. Tasks sum first, so a huge group is a few rows."""
    return ledger.groupBy(struct(*by).alias("group"), FAILURE_BITS).agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def _sum_if(name: str, condition: Column) -> Column:
    return F.sum(when(condition, col(name)).otherwise(0))


def _metrics_sql() -> str:
    """SQL for a struct of all measurements of the column `text`."""
    measures = {
        "n_words": "size(words)",
        "word_chars": "chars",
        "n_symbols": _char_count_sql("[#*$%&|<>]"),
        "n_letters": "chars - " + _char_count_sql(r"[^\p{L}\p{M}]"),
        "n_capitals": _char_count_sql(r"\p{Lu}"),
        "n_unreadable": "if(contains(solid, '�'), " + _char_count_sql("�") + ", 0)",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_finished_lines": """size(filter(
            lines, line -> contains('.!?"»”。！？', right(btrim(line, ' \\t\\r'), 1))))""",
        "n_repeat_words": _repeated_words_sql(),
    }
    fields = ", ".join(f"bigint({value}) AS {name}" for name, value in measures.items())
    return let(
        f"struct({fields})",
        words=f"array_remove(split(text, r'[{_WHITESPACE}]+'), '')",
        lines=f"filter(split(text, '\\n'), line -> line RLIKE r'[^{_WHITESPACE}]')",
        solid="concat_ws('', words)",
        chars="length(solid)",
    )


def _char_count_sql(character_class: str) -> str:
    return f"length(concat_ws('', regexp_extract_all(solid, r'{character_class}+', 0)))"


def _repeated_words_sql() -> str:
    """Sorting brings equal windows together; each then adds the words that it is first to cover."""
    width = _WINDOW_WORDS
    window = ", ".join(f"words[i + {step}]" for step in range(width))
    covered = let(
        f"""aggregate(
            transform(starts, (start, i) -> least({width}, start - get(starts, i - 1))),
            0, (total, more) -> total + more)""",
        ordered="sort_array(transform(windows, (phrase, start) -> struct(phrase, start)))",
        starts="""sort_array(filter(ordered, (one, i) -> one.phrase IN (
            get(ordered, i - 1).phrase, get(ordered, i + 1).phrase)).start)""",
    )
    if_any = let(
        f"if(size(array_distinct(windows)) = size(windows), 0, {covered})",
        windows=f"transform(sequence(0, size(words) - {width}), i -> concat_ws(' ', {window}))",
    )
    return f"if(size(words) <= {width}, 0, {if_any})"
