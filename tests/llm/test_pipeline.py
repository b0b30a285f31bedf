"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from dqstream.llm import queries
from dqstream.llm.near_duplicates import SimilarityConfig
from tests.llm.corpora import make_edge_case_rows, with_conflicting_columns, words_of
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.support import to_records, read_input_rows, to_sorted_tuples
from tests.test_task_failures import inject_task_failures


def write_data_folder(
    folder, source_dir: str, documents: list[dict], labelled: bool = True
) -> str:
    schema = pq.read_schema(f"{source_dir}/documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(documents, schema), folder / "documents.parquet"
    )
    labels = pq.read_table(f"{source_dir}/labels.parquet")
    pq.write_table(
        labels if labelled else labels.slice(0, 0), folder / "labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def data_dir(small_dir, tmp_path_factory) -> str:
    edge_cases = [
        {"doc_id": None if n is None else 5000 + n, "text": text}
        for n, text in make_edge_case_rows(3000)
    ]
    documents = read_input_rows(small_dir, "documents")
    documents += documents[:9] + edge_cases
    return write_data_folder(tmp_path_factory.mktemp("corpus"), small_dir, documents)


@pytest.fixture(scope="module")
def outputs(spark, data_dir, tmp_path_factory) -> dict[str, list[dict]]:
    """Return the input rows and each stage's output rows, in file order."""
    folder = tmp_path_factory.mktemp("stages")
    docs = with_conflicting_columns(queries.read_table(spark, data_dir, "documents"))
    results = {"input": to_records(docs)}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}.parquet")
        docs, results[name] = queries.read_table(spark, folder, name), read_input_rows(
            folder, name
        )
    return results


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_all_stages_except_encode_preserve_columns(outputs):
    assert (
        len({tuple(rows[0]) for name, rows in outputs.items() if name != "encode"}) == 1
    )


def test_quality_filter_agrees_with_labels(outputs, data_dir):
    labels = read_input_rows(data_dir, "labels")
    is_correct = [
        (row["doc_id"] in ids(outputs["quality"])) == row["quality"] for row in labels
    ]
    assert sum(is_correct) >= 0.95 * len(labels)


def test_deduplication_keeps_one_document_per_cluster(outputs):
    clusters = brute_force_clusters(
        [(row["doc_id"], row["text"]) for row in outputs["quality"]], SimilarityConfig()
    )
    retained_ids = ids(outputs["near_duplicates"])
    assert set(retained_ids) == {
        doc_id for doc_id, _, _, is_retained in clusters if is_retained
    }
    assert (
        len({(row["doc_id"], row["text"]) for row in outputs["near_duplicates"]})
        == retained_ids.total()
    )
    assert len(retained_ids) < len(ids(outputs["quality"]))


def test_email_addresses_are_pseudonymized(outputs):
    emails_before, emails_after = (
        {word for row in outputs[name] for word in words_of(row["text"]) if "@" in word}
        for name in ("near_duplicates", "pseudonyms")
    )
    assert len(emails_before) == len(emails_after) > 0
    assert not emails_before & emails_after
    assert ids(outputs["pseudonyms"]) == ids(outputs["near_duplicates"])


def test_mix_increases_word_count_by_50_percent(outputs):
    words_before, words_after = (
        sum(len(words_of(row["text"])) for row in outputs[name])
        for name in ("pseudonyms", "mix")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)
    assert max(ids(outputs["mix"]).values()) == 2


def test_piece_ids_decode_to_mixed_texts_in_order(outputs):
    model_path = queries.tokenizer_file(queries.PIECE_MODEL)
    sorted_rows = sorted(
        outputs["encode"], key=lambda row: (row["shard"], row["shard_row"])
    )
    piece_ids = [row["piece_ids"] for row in sorted_rows]
    texts = sentencepiece.SentencePieceProcessor(model_file=model_path).decode(
        piece_ids
    )
    assert texts == [row["text"] for row in outputs["mix"]]
    assert len(set(map(tuple, piece_ids))) > len(set(texts))


def test_end_to_end_run_matches_per_stage_output(spark, outputs, data_dir):
    expected = pa.Table.from_pylist(outputs["encode"])
    assert to_sorted_tuples(corpus_pipeline.run(spark, data_dir)) == to_sorted_tuples(
        expected
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_recovers_from_task_failures(spark, small_dir, stage):
    docs = spark.createDataFrame(pq.read_table(f"{small_dir}/documents.parquet"))
    expected = to_sorted_tuples(stage(spark, docs, small_dir))
    assert (
        to_sorted_tuples(stage(spark, inject_task_failures(docs), small_dir))
        == expected
    )


def test_quality_filter_keeps_all_documents_when_labels_are_empty(
    spark, small_dir, tmp_path
):
    folder = write_data_folder(
        tmp_path, small_dir, [{"doc_id": 1, "text": "a text"}], labelled=False
    )
    docs = queries.read_table(spark, folder, "documents")
    assert corpus_pipeline.filter_by_quality(spark, docs, folder).count() == 1


def test_empty_input_returns_no_rows(spark, small_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(tmp_path, small_dir, [])).count()
        == 0
    )
