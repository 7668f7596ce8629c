import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import length, lit

import corpus_pipeline
from keyfold.llm import queries
from keyfold.llm.rows import salted_lookup
from tests.llm.corpus import documents, make_document_rows, generate_text, split_words
from tests.support import assert_rows_equal_unordered, get_physical_plan, collect_rows

BUILT_IN_ONLY = [
    "quality_verdicts",
    "url_verdicts",
    "source_mixture",
    "license_labels",
    "exact_copies",
]
FOOTER = "Subscribe to our newsletter for more stories like this one and follow us for updates"


def stored(spark, rows, data_dir):
    docs = documents(spark, rows).withColumns(
        {"lang": lit("en"), "n_chars": length("text").cast("long")}
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    return spark.read.parquet(str(data_dir / "documents.parquet"))


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 100), "a" if n < 30 else "b") for n in range(40)]
    rows = [
        (n, text + f"\n{FOOTER}" * (n < 8), source) for n, text, source in clean_rows
    ] + [
        (100, "too short", "a"),
        (101, "again and " * 50, "a"),
        (102, f"{generate_text(102, 10)}\n{FOOTER}", "a"),
        (103, generate_text(20, 100).replace(" ", "  "), "b"),
        (104, generate_text(21, 100).title() + " the end", "b"),
    ]
    docs = input_df = stored(spark, rows, tmp_path)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert (
            docs.dtypes == input_df.dtypes
            and docs.where("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(
            sorted(collect_rows(docs.select("doc_id", "text", "source")))
        )

    assert stage_outputs[:3] == [
        clean_rows + rows[-2:],
        clean_rows + rows[-1:],
        clean_rows,
    ]
    assert Counter(
        source for _, text, source in stage_outputs[3] for _ in split_words(text)
    ) == {"a": 1333, "b": 2667}
    first_chunks_df = (
        corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").select("doc_id")
    )
    assert sorted(collect_rows(first_chunks_df)) == [
        row[:1] for row in stage_outputs[3]
    ]


def test_shingle_join_skips_texts_sharing_only_a_footer(spark, tmp_path, monkeypatch):
    joined_text_counts = []

    def spy_salted_lookup(df, table, keys, scatter):
        if keys == ["shingle"]:
            joined_text_counts.append(df.select("text").distinct().count())
        return salted_lookup(df, table, keys, scatter)

    monkeypatch.setattr("keyfold.llm.quality.salted_lookup", spy_salted_lookup)
    bodies = [generate_text(n, 300) for n in range(120)]
    near_duplicates = [
        f"{generate_text(200, 60)}\n{generate_text(n, 3)}" for n in range(300, 410)
    ]
    short_texts = [generate_text(n, 4) for n in range(1000, 13_000)]
    docs = stored(
        spark,
        make_document_rows(
            [*[f"{body}\n{FOOTER}" for body in bodies], *near_duplicates, *short_texts]
        ),
        tmp_path,
    )
    cleaned_df = corpus_pipeline.quality_rules(spark, docs, str(tmp_path))
    assert_rows_equal_unordered(
        cleaned_df.select("doc_id", "text"), enumerate(bodies + near_duplicates)
    )
    assert sum(joined_text_counts) == len(near_duplicates)


def test_handles_edge_case_rows(spark, tmp_path, awkward_rows):
    stored(spark, awkward_rows, tmp_path)
    packed_ids = {
        doc_id
        for (doc_id,) in collect_rows(
            corpus_pipeline.run(spark, str(tmp_path)).select("doc_id")
        )
    }
    assert packed_ids <= {7, 9, None, -(2**63)} and (7 in packed_ids) == (
        len(awkward_rows) > 3
    )


@pytest.mark.parametrize("query", BUILT_IN_ONLY)
def test_built_in_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, generated_dir, monkeypatch, query
):
    plans, original_save = [], DataFrameWriter.save
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda self, path: plans.append(get_physical_plan(self._df))
        or original_save(self, path),
    )
    plans.append(get_physical_plan(getattr(queries, query)(spark, str(generated_dir))))
    assert len(plans) > 1 and not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", "".join(plans)
    )
