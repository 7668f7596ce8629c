import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from keyfold.llm.queries import toxicity_scores
from keyfold.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import LONG_TEXT, documents, make_document_rows, generate_text
from tests.support import assert_rows_equal_unordered, make_df, collect_rows, sql_rows

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults for testing.
INSULTS = ["zorglub", "zorglubs", "zorglubby", "quaxvik", "quaxviks", "wibzy"]


def generate_corpus(seed, count):
    """Return (text, span) pairs of eight-sentence texts. Every fourth has a toxic sentence at ``span``; the rest have None."""
    rng, corpus = random.Random(seed), []
    for doc_id in range(count):
        sentences, span = [generate_text(rng.random(), 6) for _ in range(8)], None
        if doc_id % 4 == 0:
            toxic_index = rng.randrange(8)
            sentences[toxic_index] = (
                f"{generate_text(rng.random(), 3)} {rng.choice(INSULTS)}, {generate_text(rng.random(), 2)}"
            )
            start = sum(len(sentence) + 2 for sentence in sentences[:toxic_index])
            span = start, start + len(sentences[toxic_index])
        corpus.append(
            (
                "".join(
                    sentence + rng.choice([". ", "! ", "\r\n"])
                    for sentence in sentences
                ),
                span,
            )
        )
    return corpus


def training_tables(spark):
    corpus = generate_corpus(1, 400)
    labels = [
        (doc_id, int(span is not None)) for doc_id, (_, span) in enumerate(corpus)
    ]
    labels += [(0, 0), (1, None), (None, 1), (9999, 1)]
    return documents(spark, make_document_rows([text for text, _ in corpus])), make_df(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*training_tables(spark))


def test_query_achieves_high_auc_on_held_out_documents(spark, generated_dir):
    labels = dict(sql_rows(generated_dir, "SELECT doc_id, toxic FROM labels"))
    rows = toxicity_scores(spark, str(generated_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    toxic_scores, clean_scores = (
        [r.score for r in rows if r.held_out and labels.get(r.doc_id) == label]
        for label in (1, 0)
    )
    assert (
        np.greater.outer(toxic_scores, clean_scores).mean() > 0.9
        and np.mean(np.array(clean_scores) >= 0.5) < 0.03
    )


def test_held_out_labels_do_not_leak_into_training(spark, generated_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(generated_dir / "documents.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = spark.read.parquet(str(generated_dir / "labels.parquet")).withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows_equal_unordered(
        toxicity_scores(spark, str(tmp_path)),
        collect_rows(toxicity_scores(spark, str(generated_dir))),
    )


def test_locates_toxic_sentence_from_document_level_labels(spark, model):
    held_out = generate_corpus(2, 200)
    for row in score_toxicity(
        documents(spark, make_document_rows([text for text, _ in held_out])), model
    ).collect():
        span = held_out[row.doc_id][1]
        assert (row.score >= 0.5) == (span is not None)
        assert [(sentence.start, sentence.end) for sentence in row.sentences] == (
            [span] if span else []
        )


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    (row,) = score_toxicity(
        documents(spark, make_document_rows(["One. Two wibzy!? Three\nfour"])), model, 0
    ).collect()
    assert len(row.sentences) == 4
    assert row.score == pytest.approx(
        1 - np.prod([1 - sentence.score for sentence in row.sentences])
    )


def test_detects_unseen_insult_variant_at_end_of_long_text(spark, model):
    docs = documents(
        spark, make_document_rows([LONG_TEXT, LONG_TEXT + "\n«ZORGLUBER»"])
    )
    clean_row, toxic_row = sorted(score_toxicity(docs, model).collect())
    assert clean_row.score < 0.5 < toxic_row.score and [
        sentence.start for sentence in toxic_row.sentences
    ] == [len(LONG_TEXT) + 1]


def test_handles_edge_case_rows(spark, model, awkward_rows):
    docs = documents(spark, awkward_rows)
    edge_case_model = fit_toxicity(
        docs,
        make_df(
            spark, [(row[0], n % 2) for n, row in enumerate(awkward_rows)], LABEL_SCHEMA
        ),
    )
    for fitted_model in (model, edge_case_model):
        scores = collect_rows(
            score_toxicity(docs, fitted_model).select("doc_id", "score")
        )
        assert_rows_equal_unordered(
            [row[:1] for row in scores], [row[:1] for row in awkward_rows]
        )
        assert all(
            score == 0 if doc_id in (1, 2, 3) else 0 <= score <= 1
            for doc_id, score in scores
        )


@pytest.mark.parametrize(
    "bound", [{"max_documents": 3}, {"max_text_bytes": 1000}, {"max_features": 0}]
)
def test_training_respects_size_limits(spark, bound):
    assert fit_toxicity(*training_tables(spark), **bound).features == []
