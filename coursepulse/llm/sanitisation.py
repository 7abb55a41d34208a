"""Mask PII and the terms that could re-identify it after masking.

Implements information-theoretic sanitisation (Sánchez and Batet, JASIST 2016). A protected entity c
has information content -log p(c), of which a term t reveals log p(c, t) / (p(c) p(t)). The revealed
fraction is the term's *disclosure*: 1 if t occurs only with c, 0 if they are independent.
Probabilities are relative document frequencies. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    bit_xor,
    call_function,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from coursepulse.llm.corpus import TERM_PATTERN, terms, text_key, whole_text
from coursepulse.llm.identifiers import IDENTIFIERS, Identifier, find_identifier_spans
from coursepulse.llm.spans import find_all, find_gaps, let
from coursepulse.operators.reuse import (
    broadcast_if_small,
    checkpoint,
    add_optimizer_barrier,
    fits_broadcast,
    prepare_lookup_for_join,
    estimate_size_in_bytes,
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """The identifiers to protect and the disclosure thresholds for redacting terms."""

    identifiers: Sequence[Identifier] = IDENTIFIERS
    # Minimum support of an (entity, term) pair, in distinct texts. Any word unique to one text
    # appears fully disclosing, so terms below this support are generalised but never removed.
    min_texts: int = 2
    generalise_at: float = 0.9
    remove_at: float = 1.0
    # Whether to also redact the terms of supported pairs in texts with no protected entity.
    everywhere: bool = False


def _with_identifiers(documents: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Wrap each row in a ``document`` struct and add ``text`` and identifier spans (``found``)."""
    texts = documents.select(struct("*").alias("document"), whole_text().alias("text"))
    identifier_spans = find_identifier_spans(col("text"), policy.identifiers)
    return add_optimizer_barrier(texts.withColumn("found", identifier_spans), ["found"])


def _extract_entities_and_terms(texts: DataFrame) -> DataFrame:
    """Return ``entities``, ``terms`` and a row count (``copies``) per distinct text with PII."""
    return (
        texts.filter("size(found) > 0")
        .groupBy("text", array_distinct("found.entity").alias("entities"))
        .agg(count("*").alias("copies"))
        .withColumn("text_key", text_key(col("text")))
        .withColumn("terms", array_distinct(terms(col("text"))))
        .drop("text")
    )


def _count_cooccurrences(pii_texts: DataFrame, min_texts: int) -> DataFrame:
    """Return the distinct entity and co-occurrence document counts for each ``term``.

    Entities that occur in exactly the same texts have identical counts, so they are deduplicated
    first. A long list of addresses is therefore joined with its terms once, not once per address.
    """
    mentions = pii_texts.select(
        "text_key", "copies", explode("entities").alias("entity")
    )
    deduplicated_entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            bit_xor(xxhash64("text_key")).alias("texts"),
        )
        .groupBy("with_entity", "texts")
        .agg(F.min("entity").alias("entity"))
    )
    entities_by_text = (
        mentions.join(prepare_lookup_for_join(deduplicated_entities), "entity")
        .groupBy("text_key")
        .agg(collect_list(struct("entity", "with_entity")).alias("scored"))
    )
    return (
        pii_texts.join(prepare_lookup_for_join(entities_by_text), "text_key")
        .select("copies", "scored", explode("terms").alias("term"))
        .select("copies", "term", inline("scored"))
        .groupBy("entity", "with_entity", "term")
        .agg(
            F.sum("copies").alias("with_both"),
            (count("*") >= min_texts).alias("is_supported"),
        )
        .drop("entity")
        .distinct()
    )


def _score_disclosing_terms(
    documents: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each risky term's maximum ``disclosure``, overall and among ``supported`` pairs."""
    pii_texts = checkpoint(
        _extract_entities_and_terms(_with_identifiers(documents, policy))
    )
    doc_freqs = (
        documents.select(explode(array_distinct(terms(whole_text()))).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    information_content = log(lit(documents.count()) / col("with_entity"))
    conditional_information = log(col("with_term") / col("with_both"))
    return (
        _count_cooccurrences(pii_texts, policy.min_texts)
        .join(doc_freqs.hint("merge"), "term")
        .withColumn(
            "disclosure", 1 - try_divide(conditional_information, information_content)
        )
        .filter(col("disclosure") >= policy.generalise_at)
        .groupBy("term")
        .agg(
            F.max("disclosure").alias("disclosure"),
            F.max(when(col("is_supported"), col("disclosure"))).alias("supported"),
        )
    )


def compute_term_disclosures(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each ``term`` and its maximum ``disclosure``, if at least ``policy.generalise_at``.

    All documents are counted and every entity is scored, even if it occurs in only one text. An
    entity that occurs in every document has no information content to disclose.
    """
    return _score_disclosing_terms(documents, policy).select("term", "disclosure")


def _find_risky_terms(
    texts: DataFrame, disclosures: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return sorted arrays of the ``risky`` terms and the subset ``to_remove`` per ``text_key``."""
    should_remove = col("supported") >= policy.remove_at
    return checkpoint(
        texts.withColumn("text_key", text_key(col("text")))
        .select("text_key", explode(array_distinct(terms(col("text")))).alias("term"))
        .join(broadcast_if_small(disclosures), "term")
        .groupBy("text_key")
        .agg(
            sort_array(collect_set("term")).alias("risky"),
            sort_array(collect_set(when(should_remove, col("term")))).alias(
                "to_remove"
            ),
        )
    )


def _with_risky_terms(
    texts: DataFrame, disclosures: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Join each text with its risky terms.

    Texts without PII rarely have any, and are shuffled only if their lookup is too big to broadcast.
    """

    def join_risky_terms(df: DataFrame, risky_terms: DataFrame) -> DataFrame:
        keyed_texts = df.withColumn("text_key", text_key(col("text")))
        return keyed_texts.join(broadcast_if_small(risky_terms), "text_key", "left")

    disclosing_terms = checkpoint(disclosures.select("term", "supported"))
    global_terms = disclosing_terms.filter(
        lit(policy.everywhere) & isnotnull("supported")
    )
    pii_texts = texts.filter("size(found) > 0")
    non_pii_texts = texts.filter("size(found) = 0")
    pii_lookup = _find_risky_terms(pii_texts, disclosing_terms, policy)
    # Without limit(0), Spark would scan all non-PII texts even when there are no terms to join.
    non_pii_lookup = _find_risky_terms(
        non_pii_texts.limit(0) if global_terms.isEmpty() else non_pii_texts,
        global_terms,
        policy,
    )
    if fits_broadcast(
        estimate_size_in_bytes(
            combined_lookup := pii_lookup.unionByName(non_pii_lookup)
        )
    ):
        return join_risky_terms(texts, combined_lookup)
    return join_risky_terms(pii_texts, pii_lookup).unionByName(
        join_risky_terms(non_pii_texts, non_pii_lookup)
    )


def _build_edit(
    start: Column, rank: Column, end: Column, kind: Column, replacement: Column
) -> Column:
    """Build a struct of a span and its replacement. The field order determines the sort order."""
    fields = {
        "start": start,
        "rank": rank,
        "end": end,
        "kind": kind,
        "replacement": replacement,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _build_identifier_edit(span: Column) -> Column:
    placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
    return _build_edit(
        span["start"], span["rank"], span["end"], span["kind"], placeholder
    )


def _sorted_array_contains(word: Column, array_col: str) -> Column:
    """Check if a sorted term array contains a word, using binary search as it can be very large."""

    def binary_search(term: Column) -> Column:
        def advance(index: Column, bit: Column) -> Column:
            next_index = index + call_function("shiftleft", lit(1), bit)
            return when(get(array_col, next_index) <= term, next_index).otherwise(index)

        bits = sequence(F.length(F.bin(size(array_col))) - 1, lit(0))
        return get(array_col, aggregate(bits, lit(0), advance)).eqNullSafe(term)

    return let(lower(word), binary_search)


def _build_term_edits(gap: Column) -> Column:
    """Build the edits for the risky terms in a text segment between identifiers."""

    def build_word_edit(word: Column) -> Column:
        should_remove = _sorted_array_contains(word["value"], "to_remove")
        replacement = (
            when(should_remove, "")
            .when(word["value"].rlike(r"^\p{N}"), "[NUMBER]")
            .when(word["value"].rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[WORD]")
        )
        kind = when(should_remove, "removed").otherwise("generalised")
        start = gap["start"] + word["start"]
        end = gap["start"] + word["end"]
        return _build_edit(start, lit(0), end, kind, replacement)

    words = find_all(gap["value"], TERM_PATTERN)
    risky_words = F.filter(
        words, lambda word: _sorted_array_contains(word["value"], "risky")
    )
    return transform(risky_words, build_word_edit)


def _sanitise_documents(documents: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return each ``document`` with its ``spans`` and redacted ``text``."""
    texts = _with_identifiers(documents, policy)
    text, spans = col("text"), col("spans")
    pii_edits = transform("found", _build_identifier_edit)
    term_edits = flatten(transform(find_gaps(text, col("found")), _build_term_edits))
    edits = when(isnull("risky"), pii_edits).otherwise(
        sort_array(concat(pii_edits, term_edits))
    )
    segments = zip_with(
        find_gaps(text, spans),
        spans,
        lambda gap, span: concat_ws("", gap["value"], span["replacement"]),
    )
    redacted = when(size(spans) > 0, array_join(segments, "")).otherwise(
        col("document.text")
    )
    return (
        _with_risky_terms(texts, _score_disclosing_terms(documents, policy), policy)
        .withColumn("spans", edits)
        .select("document", "spans", redacted.alias("text"))
    )


def find_personal_data(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``spans`` and redacted ``text``.

    Each span has ``start`` and ``end`` code point offsets, a ``kind`` and a ``replacement``.
    Identifiers are replaced with a placeholder for their kind, such as ``[EMAIL]``; overlapping
    identifiers each get one. Disclosing terms are either ``generalised`` to ``[NAME]``,
    ``[NUMBER]`` or ``[WORD]``, or ``removed``. Texts without spans, including null or empty ones,
    are unchanged.

    Duplicate rows and rows with a null id each produce a result and count as separate documents.
    Other columns are ignored, and empty input returns no rows.
    """
    return _sanitise_documents(documents, policy).select(
        "document.doc_id", "spans", "text"
    )


def sanitise(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Redact ``text`` as in ``find_personal_data`` and update ``n_chars`` if present.

    All rows and columns are preserved.
    """
    document = col("document").withField("text", col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        n_chars = when(size("spans") > 0, length).otherwise(col("document.n_chars"))
        document = document.withField("n_chars", n_chars)
    return (
        _sanitise_documents(documents, policy)
        .select(document.alias("row"))
        .select("row.*")
    )
