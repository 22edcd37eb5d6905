"""Test joining findings to documents when the findings are too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chatbazaar.llm.expressions import document_key
from chatbazaar.llm.frames import join_findings, settle
from tests.llm.corpora import create_documents_df, with_conflicting_columns
from tests.support import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_prefiltered_join_matches_plain_join(spark, cluster_like, how):
    rows = [
        *((n, f"text {n}") for n in range(300)),
        (None, None),
        (None, "text"),
        (7, "text 7"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    flagged_df = docs.filter("doc_id % 7 = 0 OR text IS NULL")
    findings_df = settle(
        flagged_df.select(document_key().alias("found"), F.lit(1).alias("n")).distinct()
    )
    expected_df = docs.join(findings_df, document_key() == F.col("found"), how).drop(
        "found"
    )
    assert_same_rows(join_findings(docs, document_key(), findings_df, how), expected_df)
