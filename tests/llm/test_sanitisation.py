"""Test identifier detection against reference regexes and disclosure risk on synthetic corpora.

All names, addresses and numbers are fictitious.
"""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import length

from corpus_pipeline import mask_personal_data
from coursepulse.llm.corpus import read_documents, whole_text
from coursepulse.llm.identifiers import find_identifier_spans, named_entities
from coursepulse.llm.queries import personal_data_report
from coursepulse.llm.sanitisation import (
    SanitisationPolicy,
    find_personal_data,
    sanitise,
    compute_term_disclosures,
)
from tests.llm.support import EDGE_CASE_ROWS, row_multiset, documents, physical_plan
from tests.support import configured, task_loads


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    weighted = (
        digit * (i % 2 + 1) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        14 <= len(extract_digits(text)) <= 19
        and sum(sum(divmod(x, 10)) for x in weighted) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where Marlowe always co-occurs with one email, and Quill 3 times out of 4."""
    texts = [
        "Write to Marlowe Quill at mq@example.org today.",
        "MQ@example.org reaches Quill, or rather marlowe.",
        "🙂 Quill, Marlowe: mq@example.org " + "and so on " * 5 + "says Marlowe",
        "A quill is a pen.",
        *["Ask Zebulon at z@example.org"] * 3,
        *(f"Write to them today or at noon, and so on; rather {i}" for i in range(393)),
    ]
    return documents(spark, enumerate(texts))


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = (
        "a _ @ . - + ( ) 🙂 é 1 25 256 007 0.0 1.2.3.4 x@y.z a@b +1 555 4111111111111111"
        " 4111-1111-1111-1111 +4915112345678 99999999999 000000000000".split()
    )
    texts = [
        "".join(rng.choices([*fragments, " ", "\n"], k=rng.randint(0, 300)))
        for _ in range(300)
    ]
    rows = [*enumerate(texts), (None, "a@b.c_d@e.f"), *EDGE_CASE_ROWS]
    results = (
        documents(spark, rows)
        .select("text", find_identifier_spans(whole_text()))
        .collect()
    )
    assert {span.kind for _, spans in results for span in spans} == set(PII_RULES)
    for text, spans in results:
        assert [(span.kind, span.start, span.end) for span in spans] == reference_spans(
            text
        )


def test_disclosure_is_pmi_divided_by_information_content(corpus):
    information_content = -math.log(3 / 400)
    pmi = math.log((3 / 400) / (3 / 400 * 4 / 400))
    assert dict(compute_term_disclosures(corpus).collect()) == {
        "marlowe": 1.0,
        "quill": pytest.approx(pmi / information_content),
        **dict.fromkeys(["ask", "zebulon", "reaches", "says", "mq", "z"], 1.0),
    }


def test_cooccurrence_spans_the_whole_document(spark):
    filler = "and so on " * 10
    messages = [f"Marlowe {filler * repeats} mq@example.org" for repeats in range(1, 4)]
    texts = [*messages, f"Zebulon {filler} z@example.org", *[filler] * 100]
    results = dict(
        sanitise(documents(spark, enumerate(texts))).select("doc_id", "text").collect()
    )
    assert results[0] == f" {filler} [EMAIL]"
    assert results[3] == f"[NAME] {filler} [EMAIL]"


def test_disclosures_match_document_frequency_reference(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(300)]
    addresses = [f"a{i}@x.y b{i}@x.y" for i in range(25)]
    samples = [
        rng.sample(words, 20) + rng.sample(addresses, rng.randrange(3))
        for _ in range(50)
    ]
    texts = [" ".join(parts) for parts in samples + samples[:10]]
    parsed_docs = [
        (re.findall(r"\w+@", text), set(re.findall(r"\w+", text))) for text in texts
    ]
    doc_freq = Counter(
        key for entities, terms in parsed_docs for key in (*entities, *terms)
    )
    cooccurrences = Counter(
        (entity, term)
        for entities, terms in parsed_docs
        for entity in entities
        for term in terms
    )
    expected = {}
    for (entity, term), count in cooccurrences.items():
        pmi = math.log(count * len(texts) / (doc_freq[entity] * doc_freq[term]))
        if (disclosure := pmi / math.log(len(texts) / doc_freq[entity])) >= 0.55:
            expected[term] = max(disclosure, expected.get(term, 0))
    disclosures_df = compute_term_disclosures(
        documents(spark, enumerate(texts)), SanitisationPolicy(generalise_at=0.55)
    )
    assert dict(disclosures_df.collect()) == pytest.approx(expected)


def test_high_disclosure_terms_are_generalised_or_removed(corpus):
    results = {row.doc_id: row for row in find_personal_data(corpus).collect()}
    assert results[0].text == "Write to  [NAME] at [EMAIL] today."
    assert [(span.kind, span.start, span.end) for span in results[2].spans] == [
        ("generalised", 2, 7),
        ("removed", 9, 16),
        ("email", 18, 32),
        ("generalised", 83, 87),
        ("removed", 88, 95),
    ]
    assert results[4].text == "[NAME] [NAME] at [EMAIL]"
    assert {doc_id for doc_id, row in results.items() if row.spans} == {
        0,
        1,
        2,
        4,
        5,
        6,
    }


def test_shuffles_only_documents_with_identifiers_when_broadcast_is_disabled(
    spark, corpus, event_log_dir, monkeypatch
):
    checkpointed_df = corpus.checkpoint()
    expected = row_multiset(sanitise(checkpointed_df))
    monkeypatch.setattr("coursepulse.operators.reuse.BROADCAST_BYTE_LIMIT", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sanitised_df = sanitise(checkpointed_df)
        with task_loads(spark, event_log_dir) as loads:
            assert row_multiset(sanitised_df) == expected
    assert 0 < sum(load.shuffled for load in loads) < expected.total() / 20


def test_everywhere_policy_masks_terms_in_documents_without_the_entity(corpus):
    policy = SanitisationPolicy(
        [named_entities("person", ["Marlowe", "J. Doe"])], everywhere=True
    )
    texts = dict(sanitise(corpus, policy).select("doc_id", "text").collect())
    assert texts[3] == "A [WORD] is a pen."
    assert texts[1].endswith("[NAME], or rather [PERSON].")


def test_jobs_detect_terms_with_enough_support_in_documents_without_identifiers(
    spark, corpus, tmp_path
):
    docs_df = corpus.union(documents(spark, [(400, "Zebulon is a town.")]))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    spans = dict(
        personal_data_report(spark, str(tmp_path)).select("doc_id", "spans").collect()
    )
    assert (spans[3], spans[400]) == ("generalised:2:7", "")
    masked = row_multiset(
        mask_personal_data(spark, docs_df, str(tmp_path)), "doc_id", "text"
    )
    assert masked[3, "A [WORD] is a pen."] == masked[400, "Zebulon is a town."] == 1


def test_handles_edge_cases_long_inputs_and_overlapping_spans(spark):
    unchanged_rows = [
        *EDGE_CASE_ROWS,
        (1, "7" * 300_000),
        (2, "a" * 300_000 + " @"),
        (3, "1 " * 100_000),
    ]
    masking_cases = [
        ("1.2.3.4@example.org.", "[EMAIL][IP]."),
        ("x@" + "y." * 100_000, "[EMAIL]."),
        ("é 10.0.0.1, " * 30_000, "[WORD] [IP], " * 30_000),
    ] * 2
    input_df, expected_df = (
        documents(
            spark, [*unchanged_rows, *((None, pair[i]) for pair in masking_cases)]
        ).withColumn("n_chars", length("text"))
        for i in (0, 1)
    )
    assert row_multiset(sanitise(input_df)) == row_multiset(expected_df)
    assert sanitise(documents(spark, [])).count() == 0


def test_terms_disclosing_single_document_entities_are_generalised(spark, sample_dir):
    rows = find_personal_data(read_documents(spark, sample_dir)).collect()
    kind_counts = Counter(span.kind for row in rows for span in row.spans)
    assert kind_counts["generalised"] > 100 and not kind_counts["removed"]


def test_sample_report_matches_reference_without_python_udfs(spark, sample_dir):
    report_df = personal_data_report(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", physical_plan(report_df))
    texts = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    for row in report_df.collect():
        spans = reference_spans(texts.pop(row.doc_id))
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, *_ in spans)
        assert [row[f"n_{kind}"] for kind in PII_RULES] == [
            kind_counts[kind] for kind in PII_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(tuple(PII_RULES))
        ] == formatted_spans
    assert not texts
