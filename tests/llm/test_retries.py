"""Tests that operators with per-task running totals return correct results when failed tasks are retried."""

import numpy as np
import pytest

from factorloom.llm import concatenation, divergence, whitening
from factorloom.llm.tokenizing import Vocabulary
from tests.llm.corpora import documents, make_random_text
from tests.llm.test_concatenation import reference_boundary_records
from tests.llm.test_divergence import EXTRA_COLUMNS_DDL, reference_audit
from tests.llm.test_whitening import quantise_vectors, table
from tests.retries import inject_task_failures, run_with_task_retries

DOCUMENTS = [(n, make_random_text(n, n % 40), "aa", f"s{n % 3}") for n in range(120)]
VECTORS = np.random.default_rng(0).normal(size=(200, 5)).tolist()


def run_operators(spark):
    documents_df = inject_task_failures(documents(spark, DOCUMENTS, EXTRA_COLUMNS_DDL))
    vectors_df = inject_task_failures(table(spark, enumerate(VECTORS)))
    chunks_df = concatenation.concatenate_and_chunk(documents_df, Vocabulary.load(), 64)
    return {
        "pieces": chunks_df.drop("ids").orderBy("sequence_id", "offset").collect(),
        "audit": divergence.audit(
            divergence.count_terms(documents_df, min_documents=3), top_terms=7
        ).collect(),
        "scatter": whitening.scatter(vectors_df),
    }


@pytest.fixture(scope="module")
def retried(tmp_path_factory):
    return run_with_task_retries(run_operators, tmp_path_factory.mktemp("retried"))


def test_windows_are_contiguous_and_contain_each_document_once(retried):
    doc_order = [chunk.doc_id for chunk in retried["pieces"] if chunk.start == 0]
    assert doc_order != sorted(doc_order) == list(range(len(DOCUMENTS)))
    assert retried["pieces"] == list(
        reference_boundary_records([DOCUMENTS[doc_id][:2] for doc_id in doc_order], 64)
    )


def test_audit_does_not_double_count_terms(retried):
    assert sorted(retried["audit"]) == sorted(reference_audit(DOCUMENTS, 3, 7))


def test_scatter_matrix_is_exact_after_retries(retried):
    x = quantise_vectors(VECTORS)
    actual = retried["scatter"]
    sums = x.sum(axis=0)
    assert (actual.n, actual.sums.tolist()) == (len(x), sums.tolist())
    assert (
        actual.centred.tolist() == (len(x) * (x.T @ x) - np.outer(sums, sums)).tolist()
    )
