"""Test secret scanning. All credentials in this file are fake and grant no access."""

import random
import re
import string

import pytest
from pyspark.sql.functions import col, lit

from spokewatch.llm import queries, secret_scan
from tests.compare import assert_same_rows, final_plan, rows
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_documents, stored

HEX = "0123456789abcdef" * 2
KEY = "q7Zx9KpW2vJm4RtY8bNc3LhF"


@pytest.fixture(scope="module")
def model(spark):
    return secret_scan.fit_markov(
        secret_scan.build_training_samples(documents(spark, []))
    )


def test_pattern_spans_match_brute_force(spark, model):
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "🚲",
        "abcde",
        "f",
        "AKIA",
    ]
    fragments += ["A" * 15, HEX[:23], "\n"]
    rng = random.Random(4)
    docs = [(n, "".join(rng.choices(fragments, k=60))) for n in range(150)]
    docs += [
        (-1, "token=token: abcdefg"),
        (-2, f"{HEX} " * 5000),
        *make_edge_case_documents(),
    ]
    scanned = secret_scan.find_secrets(documents(spark, docs), model)
    actual = [
        (doc_id, [tuple(span) for span in spans if span.kind != "random"])
        for doc_id, spans in scanned.collect()
    ]
    assert_same_rows(
        actual, [(doc_id, brute_force.find_secret_spans(text)) for doc_id, text in docs]
    )
    assert not re.search("Python|Arrow|Exchange", final_plan(scanned))


def test_distinguishes_unseen_keys_from_unseen_identifiers(spark, model):
    rng = random.Random(5)
    alphabets = [
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        secret_scan.ALPHABET,
    ]
    keys = ["".join(rng.choices(rng.choice(alphabets), k=32)) for _ in range(200)]
    nouns = "invoice customer weather balance history shipping quantity journey bicycle".split()
    styles = ["_".join, lambda parts: "".join(map(str.title, parts)), "/".join]
    identifiers = [rng.choice(styles)(rng.sample(nouns, 3)) for _ in range(200)]
    scanned = secret_scan.find_secrets(
        documents(spark, list(enumerate(keys + identifiers))), model
    )
    flagged = [row.doc_id for row in scanned.filter("size(spans) > 0").collect()]
    assert sum(doc_id < 200 for doc_id in flagged) >= 196
    assert sum(doc_id >= 200 for doc_id in flagged) <= 2


def test_markov_scores_reflect_training_labels(spark):
    samples = [
        ("abababab", True),
        ("aaaaaaaa", False),
        (None, True),
        ("bbbb", None),
        ("é ", True),
    ]
    labelled = spark.createDataFrame(samples, "sample string, is_random boolean")
    model = secret_scan.fit_markov(labelled)
    scores = spark.range(1).select(
        *(model.score(lit(token)) for token in ("abab", "aaaa", "zz"))
    )
    alternating, constant, unseen = scores.first()
    assert alternating > unseen == 0 > constant


def test_redaction_merges_overlapping_spans(spark, model):
    expected = {
        None: None,
        "": "",
        "nothing to hide": "nothing to hide",
        HEX: "[REDACTED]",
        f'é token = "{HEX}" and 🚲 {KEY}.': 'é [REDACTED]" and 🚲 [REDACTED].',
        f"secret={HEX}.tail end": "[REDACTED] end",
    }
    docs = documents(spark, list(enumerate(expected)))
    assert (
        dict(rows(docs.select("text", secret_scan.redact(col("text"), model))))
        == expected
    )
    assert secret_scan.find_secrets(docs.limit(0), model).isEmpty()


def test_redacting_many_secrets_preserves_surrounding_text(spark, model):
    rng = random.Random(7)
    sizes = rng.choices([0, 3, 254, 700], weights=[50, 50, 1, 1], k=30_000)
    separators = [f" {''.join(rng.choices('é🚲\n ', k=size))} " for size in sizes]
    docs = documents(spark, [(1, "token=abcdefg".join(separators))])
    (redacted,) = docs.select(secret_scan.redact(col("text"), model)).first()
    assert redacted.split("[REDACTED]") == separators


def test_query_detects_injected_secrets_without_flagging_prose(spark, data_dir):
    texts = dict(stored(data_dir, "documents", "doc_id", "text"))
    findings = queries.secret_findings(spark, data_dir).collect()
    assert len(findings) == len(texts)
    for row in findings:
        spans = brute_force.find_secret_spans(texts[row.doc_id])
        expected_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (*counts, brute_force.sha256(",".join(expected_spans)))
        for extra_span in set(row.spans.split(",")) - {"", *expected_spans}:
            kind, start, end = extra_span.split(":")
            assert kind == "random" and re.search(
                "[0-9]", texts[row.doc_id][int(start) : int(end)]
            )
