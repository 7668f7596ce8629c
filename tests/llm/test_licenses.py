import random
import re

import pytest

from keyfold.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
    license_paragraphs,
)
from keyfold.llm.licenses import scan_licenses
from keyfold.llm.queries import license_labels
from tests.llm.corpus import (
    LONG_TEXT,
    ascii_lower,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support import assert_rows_equal_unordered, collect_rows

# Words of a synthetic license notice.
NOTICE = [f"term{n}" for n in range(40)]


def expected_words_and_names(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(template.text.split(), template.label) for template in LICENSE_NAMES]
    return words, [
        (i, label)
        for i in range(len(words))
        for p, label in phrases
        if words[i : i + len(p)] == p
    ]


def assert_finds_names(spark, rows):
    scanned_rows = collect_rows(scan_licenses(documents(spark, rows), LICENSE_NAMES))
    actual = [
        (doc_id, n_words, [(match[0], match[3]) for match in matches])
        for doc_id, n_words, matches in scanned_rows
    ]
    expected = [(doc_id, *expected_words_and_names(text)) for doc_id, text, _ in rows]
    assert_rows_equal_unordered(
        actual, [(doc_id, len(words), matches) for doc_id, words, matches in expected]
    )


def test_query_matches_brute_force(spark, generated_dir, generated_rows):
    actual_by_id = {
        row.doc_id: row for row in license_labels(spark, str(generated_dir)).collect()
    }
    for doc_id, text, _ in generated_rows:
        (words, matches), row = expected_words_and_names(text), actual_by_id.pop(doc_id)
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:5] == (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels) and set(labels) <= set(
            row.labels.split(",")
        )
        assert (0 < row.score <= 1) == bool(row.labels) and (
            "cc-by-nc" in row.labels
        ) == ("CC BY-NC" in text)
    assert not actual_by_id


def test_handles_edge_case_rows(spark, awkward_rows):
    assert_finds_names(spark, awkward_rows)


def test_license_names_match_only_consecutive_words(spark, as_if_large):
    rng = random.Random(0)
    parts = [
        "MIT ",
        "mit-",
        "License\n",
        "license.",
        "Apache_",
        "general ",
        "PUBLIC ",
        "é",
        "\xa0",
        "General Public ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(300)]
    assert_finds_names(
        spark,
        2
        * make_document_rows(
            [*texts, "mit license " * 3000, LONG_TEXT + " MIT license"]
        ),
    )


def test_fuzzy_matches_are_merged_across_diagonals_and_verified(spark):
    def embed_in_text(*parts):
        return " ".join(
            [*"abc", *[word for part in parts for word in part], generate_text(0, 20)]
        )

    cases = [
        (embed_in_text(NOTICE), [(3, 43, 1.0)]),
        (
            embed_in_text(NOTICE[:12], "xyz", NOTICE[12:25], NOTICE[27:]),
            [(3, 44, 0.95)],
        ),
        (embed_in_text(NOTICE[:20], "x", NOTICE[21:]), [(3, 43, 0.975)]),
        (embed_in_text(NOTICE, NOTICE), [(3, 43, 1.0), (43, 83, 1.0)]),
        (embed_in_text(NOTICE[4:7], NOTICE), [(6, 46, 1.0)]),
        (embed_in_text(NOTICE[:20], "x" * 30, NOTICE[20:]), []),
        (embed_in_text(NOTICE[20:], NOTICE[:20]), []),
        (embed_in_text(*[NOTICE[n : n + 4] for n in range(18)]), []),
    ]
    docs = documents(spark, make_document_rows([text for text, _ in cases]))
    scanned_df = scan_licenses(docs, [LicenseTemplate("own", " ".join(NOTICE))])
    actual = [
        [(m.start, m.end, m.coverage) for m in row.matches]
        for row in scanned_df.orderBy("doc_id").collect()
    ]
    assert actual == [matches for _, matches in cases]


def test_each_bundled_notice_matches_its_own_template(spark):
    scanned_df = scan_licenses(
        documents(
            spark,
            make_document_rows([template.text.upper() for template in LICENSE_NOTICES]),
        )
    )
    for row in scanned_df.collect():
        assert (LICENSE_NOTICES[row.doc_id].label, 0, row.n_words) in [
            (m.label, m.start, m.end) for m in row.matches
        ]


def test_detects_license_from_any_single_paragraph(spark, tmp_path):
    warranty = (
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE."
    )
    clause = (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer."
    )
    texts = [
        f"{generate_text(0, 30)} {warranty}",
        f"{clause} {generate_text(1, 30)}",
        "Preamble. Terms and conditions. Definitions.",
    ]
    docs = documents(
        spark,
        make_document_rows(
            [*texts, *[paragraph.text for paragraph in license_paragraphs()]]
        ),
    )
    docs = docs.selectExpr(
        "doc_id", "text", "'en' AS lang", "source", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual_labels = [
        row.labels for row in sorted(license_labels(spark, str(tmp_path)).collect())
    ]
    assert actual_labels[:3] == ["mit", "bsd", ""]
    for paragraph, labels in zip(license_paragraphs(), actual_labels[3:], strict=True):
        assert paragraph.label in labels.split(",")


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="must have words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("none", "...")])
