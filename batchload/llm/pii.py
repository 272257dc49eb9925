"""PII detection using regular expressions and bootstrapped context patterns.

E-mail addresses, IP addresses, card numbers and phone numbers in their standard formats are the
seeds. The tokens around each mention are its context patterns. Patterns and candidate identifiers
form a bipartite graph that is scored iteratively, as in Snowball (Agichtein and Gravano, 2000): a
pattern is scored by the values it occurs with, and a value by its highest-confidence pattern.
Values learned from trusted patterns are then detected in any context, even though they match no
standard format. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchload.functions.columns import full_match
from batchload.llm.documents import DOCUMENT_KEY, texts
from batchload.llm.words import lower_ascii
from batchload.operators.joins import lookup_table
from batchload.storage import checkpoint

# Regexes for the standard formats. Possessive quantifiers and lookbehinds do not change the
# matches; they keep matching linear and avoid stack overflows on long runs of letters or digits.
PII_PATTERNS = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# The kind assigned to a learned span whose evidence points to more than one format.
IDENTIFIER = "identifier"

# Candidate identifiers: a token containing a digit or an @, or groups of digits.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}])(?<![\p{L}\p{N}][._/-])(?:\p{L}++[._/-]?)*+[0-9@]"
    r"(?:[._@/-]?[\p{L}\p{N}]|(?<=[0-9])\)?\x20\(?[0-9])*+"
)
_MIN_IDENTIFIER_LENGTH = 6
_PII_KINDS = [*PII_PATTERNS, IDENTIFIER]
_CONTEXT_CHARS = 48
_CONTEXT_TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def find_personal_data(
    docs: DataFrame,
    min_confidence: float = 0.6,
    min_support: int = 3,
    iterations: int = 3,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` per row, sorted by start, then ``PII_PATTERNS`` order.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``confidence`` and a
    ``learned`` flag. Seed spans are the leftmost matches of each format that pass validation: IP
    octets up to 255, cards of 12 to 19 digits with a valid Luhn checksum, phones of 9 to 15 digits.
    Seed spans are always kept and may overlap each other; learned spans never overlap them.

    A context pattern is trusted once it occurs with ``min_support`` distinct known values and the
    mean confidence of all its values reaches ``min_confidence``. Values learned in each of the
    ``iterations`` are used as evidence in the next.

    Null or empty texts have no spans. Duplicate rows count once as evidence and produce duplicate
    results. Rows with a null id are dropped.
    """
    texts_df = texts(docs)
    mentions = checkpoint(_extract_mentions(texts_df))
    is_seed = F.col("kind") != IDENTIFIER
    known_values = _bootstrap_pii_values(
        mentions, min_confidence, min_support, iterations
    )

    seeds = mentions.filter(is_seed).select("*", F.lit(1.0).alias("confidence"))
    learned = mentions.filter(~is_seed).drop("kind").join(known_values, "value")
    detections = seeds.withColumn("learned", F.lit(False)).unionByName(
        learned.withColumn("learned", F.lit(True))
    )
    kind_order = F.array_position(F.lit(_PII_KINDS), F.col("kind")).alias("order")
    span = F.struct("start", kind_order, "end", "kind", "confidence", "learned")
    sorted_spans = F.transform(
        F.sort_array(F.collect_list(span)), lambda s: s.dropFields("order")
    )
    spans_by_doc = detections.groupBy(DOCUMENT_KEY).agg(sorted_spans.alias("spans"))
    spans = F.coalesce("spans", F.array())
    return (
        texts_df.select(DOCUMENT_KEY)
        .join(spans_by_doc, DOCUMENT_KEY, "left")
        .select("doc_id", spans.alias("spans"))
    )


def _extract_mentions(texts_df: DataFrame) -> DataFrame:
    """Extract valid seed matches and candidates that overlap no seed, with context patterns."""
    # Splitting on the matches yields the gaps between them, whose lengths determine the offsets.
    matches_by_kind = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("values"),
            F.split("text", pattern).alias("gaps"),
        )
        for kind, pattern in (PII_PATTERNS | {IDENTIFIER: _CANDIDATE_PATTERN}).items()
    ]
    match_contexts = F.transform(
        "values",
        lambda value, index: F.struct(
            index.alias("place"),
            value.alias("value"),
            F.length(F.get("gaps", index)).alias("gap"),
            F.right(F.get("gaps", index), F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(F.get("gaps", index + 1), F.lit(_CONTEXT_CHARS)).alias("after"),
        ),
    )
    offset_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("place")
    valid_matches = (
        texts_df.filter(F.col("text").rlike("[0-9@]"))
        .select(*DOCUMENT_KEY, F.inline(F.array(*matches_by_kind)))
        .select(*DOCUMENT_KEY, "kind", F.inline(match_contexts))
        .repartition(*DOCUMENT_KEY)
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(offset_window))
        .withColumn("start", F.col("end") - F.length("value"))
        .filter(_is_valid_match())
    )

    is_seed = F.col("kind") != IDENTIFIER
    doc_window = Window.partitionBy(DOCUMENT_KEY)
    seed_end = F.max(F.when(is_seed, F.col("end"))).over(doc_window.orderBy("start"))
    seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (seed_end > F.col("start")) | (seed_start < F.col("end"))
    return (
        valid_matches.withColumn("wanted", is_seed | ~overlaps_seed.eqNullSafe(True))
        .filter("wanted")
        .select(
            *DOCUMENT_KEY,
            "kind",
            "start",
            "end",
            "value",
            _context_patterns().alias("patterns"),
        )
    )


def _is_valid_match() -> Column:
    kind = F.col("kind")
    digits = F.regexp_replace("value", "[^0-9]", "")

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    luhn_sum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return (
        F.when(
            kind == "ip",
            full_match("value", rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"),
        )
        .when(kind == "card", F.length(digits).between(12, 19) & (luhn_sum % 10 == 0))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == IDENTIFIER, F.length("value") >= _MIN_IDENTIFIER_LENGTH)
        .otherwise(True)
    )


def _context_patterns() -> Column:
    """Build a mention's context patterns, such as ``number : _``, where ``_`` is the mention."""
    before, after = (
        F.regexp_extract_all(lower_ascii(F.col(side)), F.lit(_CONTEXT_TOKEN_PATTERN), 0)
        for side in ("before", "after")
    )
    second_last, last = (F.try_element_at(before, F.lit(index)) for index in (-2, -1))
    first, second = F.get(after, 0), F.get(after, 1)
    return F.array_compact(
        F.array(
            # Require a letter: punctuation alone is too weak a signal.
            F.when(last.rlike(r"\p{L}"), F.concat(last, F.lit(" _"))),
            F.concat(second_last, F.lit(" "), last, F.lit(" _")),
            F.concat(last, F.lit(" _ "), first),
            F.concat(F.lit("_ "), first, F.lit(" "), second),
        )
    )


def _bootstrap_pii_values(
    mentions: DataFrame, min_confidence: float, min_support: int, iterations: int
) -> DataFrame:
    """Return every seed or learned ``value`` with its ``kind`` and ``confidence``."""
    edges = checkpoint(
        mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    )
    seeds = mentions.filter(F.col("kind") != IDENTIFIER)
    seeds = seeds.select("value", "kind", F.lit(1.0).alias("confidence"))
    kind = (
        F.when(F.min("kind") == F.max("kind"), F.min("kind"))
        .otherwise(IDENTIFIER)
        .alias("kind")
    )
    # Smooth with a pseudocount of one unknown value so low-support patterns are not overconfident.
    # Sum as decimals so the result does not depend on row order.
    confidence_sum = F.sum(F.col("confidence").cast("decimal(10, 9)")).cast("double")
    precision = confidence_sum / (F.count("*") + 1)

    def select_best_per_value(scored_values: DataFrame) -> DataFrame:
        best = F.max(F.struct("confidence", F.col("kind") != IDENTIFIER, "kind")).alias(
            "best"
        )
        per_value = scored_values.groupBy("value").agg(best)
        return lookup_table(per_value.select("value", "best.kind", "best.confidence"))

    known_values = select_best_per_value(seeds)
    for _ in range(iterations):
        trusted_patterns = (
            edges.join(known_values, "value", "left")
            .groupBy("pattern")
            .agg(kind, precision.alias("confidence"), F.count("kind").alias("support"))
            .filter(
                (F.col("confidence") >= min_confidence)
                & (F.col("support") >= min_support)
            )
        )
        learned_values = edges.join(lookup_table(trusted_patterns), "pattern").select(
            seeds.columns
        )
        known_values = select_best_per_value(seeds.union(learned_values))
    return known_values
