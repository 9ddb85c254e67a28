from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillworks.llm.vocabularies import BYTE_LEVEL_BPE, get_vocabulary_path
from tillworks.scratch import materialize

# Fake credential, used only for testing.
FAKE_SECRET = "3f9a61c07be24d58a1f0c96e7d3b5a2480cf17de"
CLEAN_DOCS = {id_: generate_text(id_, 80 + id_) for id_ in range(60)}
LOW_QUALITY_DOCS = {
    id_: generate_text(id_, 80).replace(" ", " ### ") for id_ in range(100, 130)
}
DUPLICATE_DOCS = {
    200: CLEAN_DOCS[0],
    201: CLEAN_DOCS[1].upper(),
    202: CLEAN_DOCS[2].replace(" ", "  "),
}


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return each stage's output rows and physical plan, with automatic broadcast joins disabled."""
    data_dir = tmp_path_factory.mktemp("corpus")
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    labels = [
        (id_, int(id_ in CLEAN_DOCS), 0)
        for id_ in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
        if id_ % 4
    ]
    table(spark, "labels", labels).write.parquet(f"{data_dir}/labels.parquet")
    texts = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS).items(),
        (300, f'{generate_text(300, 50)} token = "{FAKE_SECRET}"'),
        *make_edge_case_documents(),
    ]
    rows = [
        (id_, text, None, [None, "a", "b"][(id_ or 0) % 3], len(text or ""))
        for id_, text in texts
    ]
    docs_df = with_conflicting_columns(table(spark, "documents", rows))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_df = stage(spark, docs_df, str(data_dir))
        assert name == "packing" or stage_df.dtypes == docs_df.dtypes
        docs_df = materialize(stage_df)
        results[name] = (
            docs_df.collect(),
            stage_df._jdf.queryExecution().executedPlan().toString(),
        )
    return results


def ids(outputs, stage):
    return Counter(row.doc_id for row in outputs[stage][0])


def test_removes_low_quality_then_duplicates_and_keeps_clean_documents(outputs):
    assert ids(outputs, "quality_rules") == Counter(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, 300, 900, 900, 901, None]
    )
    assert ids(outputs, "simhash_near_dedup") == Counter(
        [*CLEAN_DOCS, 300, 900, 901, None]
    )


def test_secret_scan_changes_only_the_document_with_a_secret(outputs):
    (changed,) = set(outputs["secret_scan"][0]) - set(outputs["simhash_near_dedup"][0])
    assert ids(outputs, "secret_scan") == ids(outputs, "simhash_near_dedup")
    assert (changed.doc_id, changed.n_chars, FAKE_SECRET in changed.text) == (
        300,
        len(changed.text),
        False,
    )


def test_packed_sequences_contain_exactly_the_mixed_documents(outputs):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(BYTE_LEVEL_BPE)))
    tokens = defaultdict(list)
    for chunk in sorted(outputs["packing"][0], key=lambda chunk: chunk.start):
        tokens[chunk.doc_id, chunk.lap] += np.frombuffer(chunk.ids, "<u4").tolist()
    unpacked = Counter(
        (id_, tokenizer.decode(token_ids[:-1]))
        for (id_, _), token_ids in tokens.items()
    )
    assert unpacked == Counter(
        (row.doc_id, row.text) for row in outputs["source_mixing"][0]
    )
    assert max(unpacked.values()) == 2


@pytest.mark.parametrize("stage", ["quality_rules", "secret_scan", "source_mixing"])
def test_native_stages_avoid_python_udfs_and_cross_joins(outputs, stage):
    assert not any(
        operator in outputs[stage][1]
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("stage", ["simhash_near_dedup", "source_mixing"])
def test_join_back_to_documents_reuses_shuffle(outputs, stage):
    assert "hashpartitioning(cast(document" not in outputs[stage][1]


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    for name in ("documents", "labels"):
        table(spark, name, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
