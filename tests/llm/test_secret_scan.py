import random
import string
from collections import Counter

import pytest

from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillworks.llm.secret_examples import train_default_model
from tillworks.llm.secret_scan import (
    REDACTED,
    redact_secrets,
    scan_for_secrets,
    train_secret_model,
)

HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def make_fake_secret(seed, alphabet, length):
    """Return a seeded random string for testing; it is not a real credential."""
    return "".join(random.Random(seed).choices(alphabet, k=length))


def make_secret_snippets(seed):
    return [
        ('token = "{}"', make_fake_secret(seed, HEX, 40)),
        ("password={}", make_fake_secret(seed, HEX, 18)),
        (
            "{}",
            "AKIA" + make_fake_secret(seed, string.ascii_uppercase + string.digits, 16),
        ),
        ("{}", "ghp_" + make_fake_secret(seed, MIXED, 36)),
        ('{{"apiKey": "{}"}}', make_fake_secret(seed, MIXED, 28)),
        ("Authorization: Bearer {}", make_fake_secret(seed, MIXED, 48)),
    ]


def make_non_secret_snippets(seed):
    return [
        f"commit {make_fake_secret(seed, HEX, 40)}",
        f"sha256: {make_fake_secret(seed, HEX, 64)}",
        make_fake_secret(seed, string.digits, 16),
        "".join(filter(str.isalpha, generate_text(seed, 7))),
        'api_key = "your_api_key_here"',
        "token=xxxxxxxxxxxxxxxxxxxxxxxx",
    ]


def embed_in_text(seed, snippet):
    return f"É🙂 {generate_text(seed, 20)} {snippet} {generate_text(-seed, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    return train_default_model(
        documents(spark, [(id_, generate_text(id_, 300)) for id_ in range(30)])
    )


def test_detects_unseen_secrets_and_ignores_similar_non_secrets(spark, model):
    secrets = [case for seed in range(25) for case in make_secret_snippets(seed)]
    non_secrets = [
        snippet for seed in range(25) for snippet in make_non_secret_snippets(seed)
    ]
    texts = [
        embed_in_text(n, s)
        for n, s in enumerate(
            [*(template.format(value) for template, value in secrets), *non_secrets]
        )
    ]
    actual = sorted(
        scan_for_secrets(documents(spark, enumerate(texts)), model).collect()
    )
    spans = [
        [texts[row.doc_id][s.start : s.start + s.length] for s in row.secrets]
        for row in actual
    ]
    assert all(row.n_candidates for row in actual)
    assert sum(
        detected == [value] for detected, (_, value) in zip(spans, secrets)
    ) >= 0.98 * len(secrets)
    assert sum(map(len, spans[len(secrets) :])) <= 0.02 * len(non_secrets)


@pytest.mark.parametrize(
    ("form", "shape"),
    [
        ("password={}", "{:.6}7"),
        ('password = "{}"', "k3&{:.7}"),
        ("'dbPassword': '{}'", "Z;4{:.7}"),
        ('secret="{}"', 'x9\\"{:.5} 4Q'),
        ('token = "{}"', "use ghp_{} for now"),
        ("postgres://admin:{}@example.com/shop", "{:.8}1"),
        ("url=mongodb+srv://app:{}@db.example.com", "p@5{:.6}"),
        ("redis://:{}@[::1]:6379", "{:.5}2"),
    ],
)
def test_fully_redacts_short_quoted_and_url_passwords(spark, model, form, shape):
    # All passwords, users and hosts here are fake test data.
    texts = [
        embed_in_text(n, form.format(shape.format(make_fake_secret(n, MIXED, 36))))
        for n in range(25)
    ]
    actual = sorted(
        scan_for_secrets(documents(spark, enumerate(texts)), model).collect()
    )
    assert [row.text for row in actual] == [
        embed_in_text(n, form.format(REDACTED)) for n in range(25)
    ]


def test_short_placeholders_are_candidates_but_not_redacted(spark, model):
    snippets = [
        "token = None",
        "password=***",
        "auth: true",
        "key: value",
        "ftp://user:${PASSWORD}@example.com",
    ]
    texts = [embed_in_text(n, snippet) for n, snippet in enumerate(snippets)]
    actual = sorted(
        scan_for_secrets(documents(spark, enumerate(texts)), model).collect()
    )
    assert [(row.n_candidates, row.text) for row in actual] == [
        (1, text) for text in texts
    ]


def test_redaction_changes_only_secrets(spark, model):
    line = 'token = "{}" and more\n'
    text_with_secrets = "".join(
        line.format(make_fake_secret(seed, HEX, 40)) for seed in range(2000)
    )
    docs_df = with_conflicting_columns(
        documents(spark, [(1, text_with_secrets), *make_edge_case_documents()])
    )
    expected_df = with_conflicting_columns(
        documents(
            spark, [(1, line.format(REDACTED) * 2000), *make_edge_case_documents()]
        )
    )
    redacted_df = redact_secrets(docs_df, model)
    assert redacted_df.dtypes == docs_df.dtypes
    assert Counter(redacted_df.collect()) == Counter(expected_df.collect())


def test_model_learns_path_features_from_reviewed_findings(spark):
    labels_by_path = {"deploy/.env": True, "tests/fixtures.py": False}
    reviewed = [
        (make_fake_secret(n, HEX, 32), "key=", None, path, labels_by_path[path])
        for n in range(100)
        for path in labels_by_path
    ]
    schema = "value string, before string, after string, path string, secret boolean"
    model = train_secret_model(
        table(spark, schema, [*reviewed, (None,) * 5]), [], max_findings=150
    )
    files = [
        (id_, f"key={make_fake_secret(500, HEX, 32)}", path)
        for id_, path in enumerate(labels_by_path)
    ]
    findings_df = scan_for_secrets(
        table(spark, "doc_id bigint, text string, file string", files), model, "file"
    )
    assert [len(row.secrets) for row in sorted(findings_df.collect())] == [1, 0]


def test_empty_input_returns_no_findings(spark):
    docs_df = documents(spark, [])
    assert scan_for_secrets(docs_df, train_default_model(docs_df)).collect() == []
