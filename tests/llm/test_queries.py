import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from backglance.llm import queries, queries_sql
from backglance.llm.quality import QualityClassifier
from backglance.llm.tasks import materialize
from backglance.llm.toxicity import ToxicityChain
from backglance.sources.warehouse import Warehouse
from tests.llm.support import EDGE_CASE_TEXTS, table, get_tokenizer_path, words_of
from tests.support import (
    area_under_roc,
    assert_matches_sql,
    connect,
    get_data_dir,
    collect_rows,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


def fetch_rows(folder, sql):
    return connect(folder).sql(sql).fetchall()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def get_contaminated_ids(folder):
    rows = fetch_rows(
        folder,
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
    )
    return {doc_id for (doc_id,) in rows}


def test_duplicate_queries_match_reference_sql(spark, folder):
    assert_matches_sql(
        queries.document_duplicates(spark, folder),
        queries_sql.DOCUMENT_DUPLICATES,
        folder,
    )
    assert_matches_sql(
        queries.embedding_duplicates(spark, folder),
        queries_sql.EMBEDDING_DUPLICATES,
        folder,
    )


def test_flags_documents_containing_benchmark_items(spark, folder):
    flagged_ids = {
        row[0]
        for row in collect_rows(queries.benchmark_contamination(spark, folder))
        if row[1]
    }
    contaminated_ids = get_contaminated_ids(folder)
    assert (
        contaminated_ids
        and contaminated_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(contaminated_ids)
    )


def test_token_files_match_reference_tokenizer(spark, folder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    offset = 0
    expected = []
    for doc_id, text in fetch_rows(
        folder, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert sorted(collect_rows(queries.grammar_token_files(spark, folder))) == expected


def test_quality_predictions_are_accurate_on_held_out_split(spark, folder):
    labels = dict(fetch_rows(folder, "SELECT doc_id, quality FROM labels"))
    scored = collect_rows(queries.quality_scores(spark, folder))
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, *_ in scored)
    assert (
        np.mean(
            [
                predicted == labels[n]
                for n, held_out, _, predicted in scored
                if held_out and n in labels
            ]
        )
        >= 0.97
    )


def test_toxicity_predictions_are_accurate_on_held_out_split(spark):
    """Check ROC AUC on prose only, since repetitive low-quality text can be labelled toxic without any toxic words."""
    folder = get_data_dir("sf0.1")
    labels = {
        n: label
        for n, label in fetch_rows(folder, "SELECT doc_id, toxic FROM labels")
        if is_held_out(n)
    }
    scored = [
        row
        for row in collect_rows(queries.toxicity_scores(spark, folder))
        if row[0] in labels
    ]
    is_prose = dict(fetch_rows(folder, "SELECT doc_id, quality FROM labels"))
    assert (
        area_under_roc(
            *zip(*((score, labels[n]) for n, _, score, *_ in scored if is_prose[n]))
        )
        >= 0.99
    )
    assert (
        np.mean([flagged == labels[doc_id] for doc_id, flagged, *_ in scored]) >= 0.98
    )


@pytest.mark.parametrize(
    "fit", [QualityClassifier.fit, ToxicityChain.fit_from_one_label]
)
def test_save_overwrites_previous_model_and_loaded_model_scores_identically(
    spark, folder, tmp_path, fit
):
    warehouse = Warehouse(spark, folder)
    path = str(tmp_path / "model")
    docs = warehouse.table("documents")
    labels = warehouse.table("labels")
    for model in fit(docs.limit(0), labels), fit(docs, labels):
        model.save(spark, path)
        assert sorted(
            collect_rows(type(model).load(spark, path).score(docs))
        ) == sorted(collect_rows(model.score(docs)))


def test_reports_later_copies_of_long_documents_as_duplicate_passages(spark, folder):
    duplicates = fetch_rows(
        folder,
        "SELECT doc_id, text FROM documents QUALIFY doc_id > min(doc_id) OVER (PARTITION BY text)",
    )
    expected = {
        (doc_id, len(text.strip().encode()))
        for doc_id, text in duplicates
        if len(words_of(text)) >= 50
    }
    matches = collect_rows(queries.duplicate_passages(spark, folder))
    assert expected and expected <= {
        (doc_id, end - start) for doc_id, start, end, *_ in matches
    }
    assert all(
        source_id < doc_id and similarity >= 0.8
        for doc_id, _, _, source_id, similarity in matches
    )


def test_word_counts_and_source_mix_account_for_all_words(spark, folder):
    word_counts = {
        doc_id: len(words_of(text))
        for doc_id, text in fetch_rows(folder, "SELECT doc_id, text FROM documents")
    }
    assert {
        row[0]: row[1] for row in collect_rows(queries.word_piece_counts(spark, folder))
    } == word_counts
    plan = queries.source_mix(spark, folder).toPandas()
    assert (
        dict(zip(plan.doc_id, plan["size"])) == word_counts
        and (plan.taken <= 3 * plan["size"]).all()
    )
    source_stats = plan.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), largest=("size", "max")
    )
    weights = np.resize([5, 2, 1], len(source_stats))
    assert source_stats.target.tolist() == pytest.approx(
        sum(word_counts.values()) * weights / weights.sum()
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.largest / 2
    ).all()


def test_each_pipeline_stage_applies_its_transformation(spark, folder):
    rows = collect_rows(Warehouse(spark, folder).table("documents"))
    edge_case_rows = [
        (5000 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, *rows[0][1:]), rows[0]]
    docs = original = table(spark, rows + edge_case_rows, DOCUMENT_SCHEMA)
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == original.dtypes
        docs = materialize(stage(spark, docs, folder), name)
        id_counts[name] = Counter(row[0] for row in collect_rows(docs))

    labels = dict(fetch_rows(folder, "SELECT doc_id, quality FROM labels"))
    texts = dict(row[:2] for row in rows)
    assert (
        np.mean(
            [
                (doc_id in id_counts["quality"]) == label
                for doc_id, label in labels.items()
            ]
        )
        >= 0.98
    )
    deduplicated_texts = [
        texts[doc_id] for doc_id in id_counts["near_dedup"] if doc_id in texts
    ]
    assert id_counts["near_dedup"] < id_counts["quality"] and len(
        deduplicated_texts
    ) == len(set(deduplicated_texts))
    assert id_counts["decontamination"] < id_counts[
        "near_dedup"
    ] and not get_contaminated_ids(folder) & set(id_counts["decontamination"])
    assert set(id_counts["mixing"]) < set(id_counts["decontamination"]) and id_counts[
        "mixing"
    ].total() > len(id_counts["mixing"])
    assert id_counts["token_ids"] == id_counts["mixing"]


def test_pipeline_handles_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        Warehouse(spark, folder).table(name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
