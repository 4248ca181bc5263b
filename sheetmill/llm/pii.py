"""PII detection for email addresses, IP addresses, card numbers and phone numbers.

Regex rules match the standard formats. A semi-Markov CRF detects other formats, such as "jo [at]
example [dot] org", national phone numbers and IPv6 addresses, while ignoring dates, amounts and
digests. It trains on any annotated text; :func:`build_weak_annotations` generates training data
when no annotations are available.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    explode,
    length,
    split,
    transform,
    xxhash64,
)

from sheetmill.llm.columns import sanitize_text, expand_struct
from sheetmill.llm.pii_examples import generate_synthetic_examples
from sheetmill.llm.pii_rules import KINDS, find_rule_spans
from sheetmill.llm.pii_segments import CUE_PATTERN, find_atom_chains, generate_segments
from sheetmill.llm.semi_crf import SemiCrf, Span
from sheetmill.llm.tasks import make_row_udf
from sheetmill.session import create_local_df

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
MAX_EXAMPLE_CHARACTERS = 500


def build_weak_annotations(
    docs: DataFrame,
    max_corpus_lines: int = 500,
    made_up: int = 2500,
    text: str = "text",
) -> DataFrame:
    """Build weakly labelled examples with ``text`` and ``spans`` for an unannotated corpus.

    Up to ``max_corpus_lines`` lines, sampled by hash and labelled by the rules, provide examples of
    the corpus's non-PII numbers. ``made_up`` synthetic sentences cover formats that the rules miss.
    """
    lines_df = (
        docs.select(
            xxhash64(sanitize_text(text)).alias("origin"),
            sanitize_text(text).alias("text"),
        )
        .withColumn("text", explode(split("text", "\n")))
        .filter(
            (length("text") <= MAX_EXAMPLE_CHARACTERS) & col("text").rlike(CUE_PATTERN)
        )
        .orderBy(xxhash64("origin", "text"))
        .limit(max_corpus_lines)
        .select("text")
        .distinct()
    )
    rule_spans_udf = make_row_udf(
        docs, None, lambda _, line: find_rule_spans(line), SPANS_SCHEMA
    )
    schema = f"text string, spans {SPANS_SCHEMA}"
    synthetic_df = create_local_df(
        docs.sparkSession, generate_synthetic_examples(made_up), schema
    )
    return lines_df.withColumn("spans", rule_spans_udf("text")).unionByName(
        synthetic_df
    )


def fit_detector(annotated_df: DataFrame, max_examples: int = 20_000) -> SemiCrf:
    """Train on at most ``max_examples`` rows of ``text`` and ``spans``, sampled by hash.

    Each example is a sentence or line of up to ``MAX_EXAMPLE_CHARACTERS``. Longer and null texts
    are ignored, and null spans are treated as empty. If an annotated span matches no candidate
    segment, it is skipped along with all candidates in the chains it overlaps.
    """
    valid_df = annotated_df.select("text", "spans").filter(
        length("text") <= MAX_EXAMPLE_CHARACTERS
    )
    examples = []
    for text, spans in (
        valid_df.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    ):
        gold_spans = [Span(span.kind, span.start, span.end) for span in spans or ()]
        for chain in find_atom_chains(text):
            start, end = chain[0].start(), chain[-1].end()
            chain_spans = [
                span for span in gold_spans if span.start < end and start < span.end
            ]
            candidates = list(generate_segments(text, chain))
            candidate_offsets = {(segment.start, segment.end) for segment in candidates}
            if candidates and all(
                (span.start, span.end) in candidate_offsets for span in chain_spans
            ):
                examples.append((candidates, chain_spans))
    return SemiCrf.fit(examples)


def find_personal_data(
    docs: DataFrame, detector: SemiCrf, text: str = "text"
) -> DataFrame:
    """Add ``rule_spans`` (rule matches) and ``spans`` (rule matches plus detector predictions).

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
    Spans are sorted by kind, in ``KINDS`` order, then by start. Predictions fully covered by rule
    matches are dropped. Each row's full text is scanned independently, including duplicates, and
    null or empty text yields no spans. Existing columns with these two names are replaced, and all
    others are preserved.
    """
    detect_udf = make_row_udf(
        docs,
        detector,
        _detect_spans,
        f"struct<rule_spans: {SPANS_SCHEMA}, spans: {SPANS_SCHEMA}>",
    )
    return expand_struct(docs, detect_udf(sanitize_text(text)))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *map(span.getField, Span._fields))
    )
    return array_join(formatted, ",")


def _detect_spans(detector: SemiCrf, text: str) -> tuple[list[Span], list[Span]]:
    rule_spans = find_rule_spans(text)
    covered = bytearray(len(text))
    for span in rule_spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    predicted = (
        span
        for chain in find_atom_chains(text)
        for span in detector.decode(generate_segments(text, chain))
    )
    new_spans = [span for span in predicted if not all(covered[span.start : span.end])]
    kind_order = [*KINDS, *detector.kinds]
    return rule_spans, sorted(
        rule_spans + new_spans, key=lambda span: (kind_order.index(span.kind), span)
    )
