"""Finding and redacting credentials, with built-in functions only.

A generous pattern proposes candidates: long unbroken tokens, long assigned values, passwords in URLs, and
values of any length that are assigned to a credential word. Most are harmless, such as long words,
checksums and placeholders. A random forest, fitted to labelled findings, tells them apart by length,
changes between kinds of characters, coverage by dictionary words, the document's path and the
neighbouring words. The forest becomes one expression, so a scan is one pass without a shuffle.

A null text has no findings and stays null. Texts are scanned whole and each row alone, so repeated rows
and rows with null ids are treated like any other. A null or missing path counts as an ordinary one.
"""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.expressions import (
    count_matches,
    with_value_evaluated_once,
    let,
    make_struct,
    safe_ratio,
    text_or_empty,
)
from tillworks.llm.forest import Forest, fit_forest
from tillworks.llm.tables import bounded_sample

DICTIONARY_WORDS = 3_000
MAX_TRAINING_FINDINGS = 20_000
THRESHOLD = 0.5
CONTEXT_CHARS = 48
REDACTED = "[SECRET]"

# Words that announce a credential, and words that announce some other random-looking string.
CREDENTIAL_WORDS = "apikey auth authorization bearer credential credentials key pass passwd password pwd secret token"
NON_SECRET_WORDS = "checksum commit digest etag example hash id integrity md5 revision sha sha1 sha256 uuid version"
CREDENTIAL_PREFIX = rf"""(?i:{"|".join(CREDENTIAL_WORDS.split())})["']? ?[:=] ?"""
# A URL is not proposed whole, which would hide the password and the tokens in it.
NO_URL = r"(?!\w+://|[\w+.:-]+://[^\s/:]*:[^\s/]+@)"
# A user name too long to look back over is accepted without its scheme.
URL_PASSWORD = r"""(?<=:)(?=[^\s/"])(?:(?<=://[^\s/:]{0,255}:)|(?<=[^\s/:]{256}:))[^\s/"]+(?=@[\w\[])"""
CREDENTIAL_VALUE = "|".join(
    [
        *(
            rf"(?<={CREDENTIAL_PREFIX}{quote})(?:[^{quote}\\\n]++|\\.)++(?={quote})"
            for quote in "\"'"
        ),
        rf"""(?<={CREDENTIAL_PREFIX}["']?)(?![=:>])[^\s"'&;]++""",
    ]
)
CANDIDATE_PATTERN = (
    rf"""(?<![A-Za-z0-9])(?:(?<=[:=] ?["']?)(?:{URL_PASSWORD}|{NO_URL}(?:{CREDENTIAL_VALUE}))|(?=\S{{8}})"""
    rf"""(?:(?<=(?:= ?|: )["']?|:["']){NO_URL}[^\s"'&;]{{8,}}+|[A-Za-z0-9+/_-]{{16,}}+(?:==?(?![\w"']))?))"""
)
# Parts of paths where made-up values, checksums and real settings are usual.
PATH_KINDS = {
    "sample_path": "test|spec|fixture|mock|example|sample|docs?/|readme",
    "checksum_path": r"[.-]lock|\.sum$|checksum|manifest",
    "settings_path": r"\.env|\.ini$|\.pem$|\.properties$|config|credential|secret",
}


class SecretModel(NamedTuple):
    dictionary: Sequence[str]
    forest: Forest


def get_frequent_words(docs: DataFrame, count: int = DICTIONARY_WORDS) -> list[str]:
    """The corpus's own dictionary: its most frequent lower-case words of 3 to 12 ASCII letters."""
    words = F.regexp_extract_all(
        text_or_empty(), F.lit(r"(?<![^ \n])[a-z]{3,12}+(?![^\s.,])"), 0
    )
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    return [row.word for row in counts.orderBy(F.desc("count"), "word").take(count)]


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = MAX_TRAINING_FINDINGS,
) -> SecretModel:
    """Fit the forest to at most ``max_findings`` labelled findings, chosen by a hash.

    A finding is a ``value``, the text ``before`` and ``after`` it, a ``path``, and whether it is a
    ``secret``. Findings without a value or label are ignored; both labels must occur.
    """
    texts = (
        F.coalesce(name, F.lit("")).alias(name)
        for name in ("value", "before", "after", "path")
    )
    labelled = findings.dropna(subset=["value", "secret"]).select(
        F.struct(*texts, "secret").alias("finding")
    )
    table = bounded_sample(labelled, "finding", max_findings).select(
        "finding.secret",
        _build_features(F.col("finding"), dictionary).alias("features"),
    )
    rows = table.collect()
    names = table.schema["features"].dataType.names
    matrix = np.array([row.features for row in rows], float).reshape(-1, len(names))
    positive = np.array([row.secret for row in rows], bool)
    return SecretModel(dictionary, fit_forest(dict(zip(names, matrix.T)), positive))


def scan_for_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """``doc_id``, ``n_candidates``, the ``secrets`` among them, and the redacted ``text``.

    Each secret has its ``start`` from 0 and ``length`` in code points, and the forest's ``score``.
    Other input columns are ignored.
    """

    def span(found: Column, end: Column) -> Column:
        return make_struct(
            start=end - F.length(found.value),
            length=F.length(found.value),
            score=found.score,
        )

    def spans(ends: Column) -> Column:
        return F.filter(
            F.zip_with("findings", ends, span), lambda each: each.score >= threshold
        )

    ends = _prefix_sums(
        F.transform(
            "findings", lambda found: F.length(found.gap) + F.length(found.value)
        )
    )
    return _scan(docs, model, path_column, threshold).select(
        "row.doc_id",
        F.size("findings").alias("n_candidates"),
        let(ends, spans).alias("secrets"),
        "text",
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """All rows and columns, with each secret in ``text`` replaced and any ``n_chars`` adjusted to it."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        changed = F.col("text") != F.col("row.text")
        row = row.withField(
            "n_chars", F.when(changed, F.length("text")).otherwise(F.col("row.n_chars"))
        )
    return (
        _scan(docs, model, path_column, threshold)
        .select(row.alias("row"))
        .select("row.*")
    )


def _scan(
    docs: DataFrame, model: SecretModel, path_column: str, threshold: float
) -> DataFrame:
    """Each ``row`` with its ``findings``, which are a value, its score and the gap before it, and its new ``text``."""
    text = text_or_empty()
    path = F.coalesce(
        F.col(path_column).cast("string") if path_column in docs.columns else F.lit(""),
        F.lit(""),
    )

    def describe(values: Column, gaps: Column) -> Column:
        def features(value: Column, place: Column) -> Column:
            before = F.right(gaps[place], F.lit(CONTEXT_CHARS))
            after = F.left(gaps[place + 1], F.lit(CONTEXT_CHARS))
            finding = make_struct(value=value, before=before, after=after, path=path)
            return let(finding, lambda found: _build_features(found, model.dictionary))

        return make_struct(
            values=values, gaps=gaps, features=F.transform(values, features)
        )

    def cut(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
            F.array(text)
        )
        return let(gaps, lambda between: describe(values, between))

    described = with_value_evaluated_once(
        docs, let(F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), cut)
    )
    finding = f"struct(value.gaps[i] AS gap, value.values[i] AS value, {model.forest.sql('f')} AS score)"
    scored = described.selectExpr(
        "row",
        "element_at(value.gaps, -1) AS rest",
        f"explode_outer(array(transform(value.features, (f, i) -> {finding}))) AS findings",
    )
    parts = F.transform(
        "findings",
        lambda found: F.concat(
            found.gap, F.when(found.score >= threshold, REDACTED).otherwise(found.value)
        ),
    )
    return scored.withColumn(
        "text", F.when(F.col("row.text").isNotNull(), F.concat_ws("", parts, "rest"))
    )


def _build_features(finding: Column, dictionary: Sequence[str]) -> Column:
    value = finding.value
    length = F.length(finding.value)
    before = F.lower(F.regexp_replace(finding.before, "(?<=[a-z])(?=[A-Z])", " "))
    # This place announces a credential by itself, whatever the user and the host are called.
    in_url = finding.before.endswith(":") & finding.after.startswith("@")

    def rate(pattern: str) -> Column:
        return safe_ratio(count_matches(value, pattern), length)

    def one_of(words: str) -> str:
        return f"(?<![a-z])(?:{'|'.join(words.split())})(?![a-z])"

    known = _build_trie_pattern(
        [*dictionary, *CREDENTIAL_WORDS.split(), *NON_SECRET_WORDS.split()]
    )
    features = {
        "length": length,
        "case_changes": rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_changes": rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "symbol_changes": rate("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        "unchanged": rate(r"(.)(?=\1)"),
        "hexadecimal": value.rlike("^[0-9A-Fa-f-]+$"),
        "templated": value.rlike(r"^[$<{%]|[(\[]"),
        "dictionary_coverage": 1
        - safe_ratio(F.length(F.regexp_replace(F.lower(value), known, "")), length),
        "credential_word": in_url
        | before.rlike(one_of(CREDENTIAL_WORDS) + "(?:[^a-z]+is)?[^a-z]*$"),
        "harmless_word_before": ~in_url
        & before.rlike(one_of(NON_SECRET_WORDS) + "(?:[^a-z]+[a-z]+)?[^a-z]*$"),
        "harmless_word_after": ~in_url
        & F.lower(finding.after).rlike("^[^a-z\n]*" + one_of(NON_SECRET_WORDS)),
        "assigned": finding.before.rlike("[:=] ?[\"']?$"),
        **{
            name: F.lower(finding.path).rlike(pattern)
            for name, pattern in PATH_KINDS.items()
        },
    }
    return F.struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )


def _build_trie_pattern(words: Sequence[str]) -> str:
    """A pattern for the longest of some alphanumeric words, in which common prefixes are tested once."""
    by_initial = groupby(sorted(set(filter(str.isalnum, words))), lambda word: word[0])
    branches = [
        initial + _build_trie_pattern([word[1:] for word in group])
        for initial, group in by_initial
    ]
    return f"(?:{'|'.join(branches)}){'?' * ('' in words)}" if branches else ""


def _prefix_sums(values: Column) -> Column:
    """Prefix sums of an array by doubling, in n log n steps."""

    def add_earlier(sums: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return F.transform(
            sums,
            lambda own, place: own + F.coalesce(F.get(sums, place - reach), F.lit(0)),
        )

    def scan(own: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(own) + 1).cast("int")), own, add_earlier
        )

    return let(values, scan)
