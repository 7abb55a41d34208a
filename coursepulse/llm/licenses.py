"""Find license notices by an exact set-similarity join of text blocks with templates.

The join follows PPJoin (Xiao, Wang, Lin and Yu, WWW 2008), adapted to containment. Words are
ordered from rare to common in the corpus. A block that holds enough of a template must hold one of
its first few words in that order, so only those are joined. Built-in functions do all the work.
"""

import json
import math
import re
import string
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    collect_set,
    explode,
    expr,
    from_json,
    inline,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
)

from coursepulse.llm.corpus import text_key, whole_text
from coursepulse.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from coursepulse.operators.reuse import (
    broadcast_if_small,
    add_optimizer_barrier,
    prepare_lookup_for_join,
)

# A word is a run of ASCII letters, digits and anything outside ASCII.
WORD_PATTERN = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"
MATCH_THRESHOLD = 0.9
INDEX_ENTRY_SCHEMA = (
    "token string, token_at int, template_id int, label string, needed int,"
    " template_tokens array<string>, wording array<string>"
)


def _tokenize_text(text: Column) -> Column:
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _tokenize_template(template: LicenseTemplate) -> list[str]:
    words = re.findall(
        "[a-z0-9\x80-\U0010ffff]+", template.text.encode().lower().decode()
    )
    if not words:
        raise ValueError(f"a template for {template.label!r} has no words")
    return words


def _sort_by_document_frequency(documents: DataFrame, tokens: set[str]) -> list[str]:
    """The templates' tokens by the number of documents that hold them; no other word can match."""
    held = explode(array_intersect(_tokenize_text(whole_text()), lit(sorted(tokens))))
    counts = dict(
        documents.select(held.alias("token")).groupBy("token").count().collect()
    )
    return sorted(tokens, key=lambda token: (counts.get(token, 0), token))


def _build_prefix_index(
    templates: Sequence[LicenseTemplate], order: list[str], threshold: float
) -> list[dict]:
    """An entry for each token of each template's prefix, which a match cannot miss altogether."""
    rank = {token: place for place, token in enumerate(order)}
    entries = []
    for template_id, template in enumerate(templates):
        wording = _tokenize_template(template)
        tokens = sorted(set(wording), key=rank.__getitem__)
        needed = math.ceil(Fraction(str(threshold)) * len(tokens))
        about = {
            "template_id": template_id,
            "label": template.label,
            "needed": needed,
            "template_tokens": tokens,
            "wording": wording,
        }
        prefix = tokens[: len(tokens) - needed + 1]
        entries += [
            {"token": token, "token_at": at, **about} for at, token in enumerate(prefix)
        ]
    return entries


def _build_candidate_blocks(
    documents: DataFrame, order: list[str], prefixes: set[str], stride: int
) -> DataFrame:
    """Blocks of two strides' words, one stride apart, of the texts that hold a prefix token."""
    texts = documents.select(
        "doc_id", "text", _tokenize_text(whole_text()).alias("words")
    )
    texts = add_optimizer_barrier(texts, ["words"]).filter(
        size(array_intersect("words", lit(sorted(prefixes)))) > 0
    )
    blocks = transform(
        sequence(lit(0), size("words") - 1, lit(stride)),
        lambda start: struct(
            start.alias("block_start"),
            F.slice("words", start + 1, 2 * stride).alias("block"),
        ),
    )
    known = array_intersect(lit(order), "words")
    return (
        texts.withColumns({"text_key": text_key(whole_text()), "known": known})
        .select("doc_id", "text_key", "known", inline(blocks))
        .withColumn("block_tokens", array_intersect("known", "block"))
    )


def match_templates(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = (*BASE_PHRASES, *NOTICES),
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Every pair of a text block and a template of whose distinct words it holds ``threshold``.

    Blocks are twice as long as the longest template and overlap by half, so any notice lies whole
    in one of them, however it is wrapped. Returns ``doc_id``, ``text_key``, ``block_start`` (words
    from 0), ``template_id`` (the index in ``templates``), ``label``, ``containment`` and
    ``places``: the words of the block's first half at which the template stands word for word.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError("need at least one template and a threshold in (0, 1]")
    wordings = [_tokenize_template(template) for template in templates]
    stride = max(map(len, wordings))
    order = _sort_by_document_frequency(
        documents, {word for wording in wordings for word in wording}
    )
    entries = _build_prefix_index(templates, order, threshold)
    index = documents.sparkSession.range(1).select(
        inline(
            from_json(lit(json.dumps(entries)), f"array<struct<{INDEX_ENTRY_SCHEMA}>>")
        )
    )
    probes = _build_candidate_blocks(
        documents, order, {entry["token"] for entry in entries}, stride
    ).select("*", posexplode_outer("block_tokens").alias("block_at", "token"))
    is_long_enough = expr("size(block_tokens) >= needed")
    has_enough_left = expr(
        "least(size(block_tokens) - block_at, size(template_tokens) - token_at) >= needed"
    )
    # A pair meets once per shared prefix token, and is verified where it meets on the rarest.
    verified = (
        probes.join(broadcast_if_small(index), "token")
        .filter(is_long_enough & has_enough_left)
        .withColumn("shared", array_intersect("template_tokens", "block_tokens"))
        .filter("get(shared, 0) = token AND size(shared) >= needed")
    )
    return verified.selectExpr(
        "doc_id",
        "text_key",
        "block_start",
        "template_id",
        "label",
        "size(shared) / size(template_tokens) AS containment",
        f"""filter(
            sequence(block_start, block_start + {stride - 1}),
            place -> slice(block, place - block_start + 1, size(wording)) = wording
        ) AS places""",
    )


def scan_licenses(
    documents: DataFrame,
    phrases: Sequence[LicenseTemplate] = BASE_PHRASES,
    notices: Sequence[LicenseTemplate] = NOTICES,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Summarise for each row the templates that ``match_templates`` finds in its text.

    ``labels`` names all of them, sorted and comma-joined, and ``score`` is the best containment.
    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the places at which one
    of ``phrases`` stands word for word. A text without a match, such as a null or empty one, gets
    empty labels, zeros and null places. Templates that tie all give their labels.

    Rows that are repeated or lack an id each get their summary. Other columns are ignored, and an
    empty table gives no row.
    """
    is_base = f"template_id < {len(phrases)} AND size(places) > 0"
    summaries = (
        match_templates(documents, (*phrases, *notices), threshold)
        .drop("doc_id")
        .distinct()
        .groupBy("text_key")
        .agg(
            expr(f"sum(size(places)) FILTER (WHERE {is_base}) AS n_base"),
            expr(f"min(array_min(places)) FILTER (WHERE {is_base}) AS first_word"),
            expr(f"max(array_max(places)) FILTER (WHERE {is_base}) AS last_word"),
            expr(f"collect_set(label) FILTER (WHERE {is_base}) AS base_labels"),
            collect_set("label").alias("labels"),
            F.max("containment").alias("score"),
        )
    )
    lengths = documents.select(
        "doc_id",
        text_key(whole_text()).alias("text_key"),
        regexp_count(whole_text(), lit(WORD_PATTERN)).cast("bigint").alias("n_words"),
    )
    return lengths.join(
        prepare_lookup_for_join(summaries), "text_key", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_base, 0) AS n_base",
        "bigint(first_word) AS first_word",
        "bigint(last_word) AS last_word",
        "concat_ws(',', sort_array(base_labels)) AS base_labels",
        "concat_ws(',', sort_array(labels)) AS labels",
        "coalesce(score, 0) AS score",
    )
