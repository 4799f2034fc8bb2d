"""Test the source divergence audit against a dense pure-Python implementation and the reference SQL."""

import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from factorloom.llm import divergence, jobs
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, make_random_text

EXTRA_COLUMNS_DDL = ", lang string, source string"


def reference_audit(rows, min_documents, top_terms):
    sources_by_lang = defaultdict(lambda: defaultdict(list))
    for _, text, lang, source in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        sources_by_lang[lang or ""][source or ""].append(
            re.findall("[a-z\x80-\U0010ffff]+", lowercased)
        )
    for lang, sources in sources_by_lang.items():
        all_texts = [terms for texts in sources.values() for terms in texts]
        vocabulary = [
            term
            for term, n in Counter(t for terms in all_texts for t in set(terms)).items()
            if n >= min_documents
        ]
        overall, _ = reference_term_shares(all_texts, vocabulary)
        source_stats = {
            source: reference_term_shares(texts, vocabulary)
            for source, texts in sources.items()
        }
        for source, (p, counts) in source_stats.items():
            distances = {
                other: sum(abs(p[t] - q[t]) for t in vocabulary)
                for other, (q, _) in source_stats.items()
                if other != source
            }
            terms = {
                t: p[t] - overall[t]
                for t in vocabulary
                if counts[t] and p[t] > overall[t]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                yield from (
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                )


def reference_term_shares(texts, vocabulary):
    counts = Counter(term for terms in texts for term in terms)
    total = sum(counts[term] + 5 for term in vocabulary)
    return {
        term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary
    }, counts


@pytest.mark.parametrize("band_entries", [2**20, 3 * 2**12])
def test_audit_matches_reference_on_edge_case_rows(spark, monkeypatch, band_entries):
    monkeypatch.setattr(divergence, "_BAND_ENTRIES", band_entries)
    rows = [
        (n, make_random_text(n, n % 60), "aa", "hot" if n % 3 == 0 else f"s{n % 11}")
        for n in range(200)
    ]
    rows += [(*row, "aa", None) for row in make_edge_case_rows()] + [
        (1, "12 + 3", "aa", "silent"),
        (1, "kato", "aa", ""),
    ]
    rows += [
        (n, "Éa_ÉA éa\0x ￿ 😀 İx"[n % 3 :], lang, "ab"[n % 2])
        for n in range(9)
        for lang in (None, "", "A/=")
    ]
    rows += [
        (n, "same words", "twins", source)
        for n in range(3)
        for source in ("😀", "￿", "z")
    ]
    rows += [
        (n, make_random_text(n, 1, "bb") * (n + 1), "termless", f"s{n}")
        for n in range(4)
    ]
    rows += [(n, [None, "", "1 + 2"][n % 3], "mute", f"s{n % 2}") for n in range(4)]
    rows += [
        (1, "few", "rare", "one"),
        (2, "few", "rare", "two"),
        (3, "few", "lone", "one"),
    ]
    actual = divergence.audit(
        divergence.count_terms(
            documents(spark, rows, EXTRA_COLUMNS_DDL), min_documents=3
        ),
        top_terms=7,
    )
    assert sorted(actual.collect()) == sorted(reference_audit(rows, 3, 7))


@pytest.mark.parametrize("tallied_terms", [1, 20, 2**15])
@pytest.mark.parametrize("min_documents", [1, 4, 30])
def test_evidence_preserves_document_frequency_up_to_threshold(
    monkeypatch, tallied_terms, min_documents
):
    monkeypatch.setattr(divergence, "_TALLIED_TERMS", tallied_terms)
    monkeypatch.setattr(divergence, "_PORTION_BYTES", 2000)
    rows = [
        dict(
            folder="ab"[n % 3 == 0],
            source="",
            text=f"{make_random_text(n, n % 40)} é" * (n % 4),
        )
        for n in range(600)
    ]
    partitions = [
        [pa.RecordBatch.from_pylist(rows[start : start + 200])]
        for start in (0, 200, 400)
    ]
    actual = [
        row
        for partition in partitions
        for batch in divergence._extract_terms(min_documents, partition)
        for row in batch.to_pylist()
    ]
    doc_freqs = Counter(
        (row["folder"], term) for row in actual for term in set(row["terms"].split())
    )
    evidence_counts = Counter(
        (row["folder"], term) for row in actual for term in row["evidence"].split()
    )
    assert len(actual) == len(rows) and evidence_counts.keys() == doc_freqs.keys()
    assert all(
        min(n, min_documents) <= evidence_counts[term] <= n
        for term, n in doc_freqs.items()
    )
    assert evidence_counts["a", "é"] == len(partitions) * min_documents


def test_keeps_term_with_exactly_min_documents_across_partitions(spark):
    rows = [
        (
            n,
            "all all" + " enough" * (n % 4 == 0) + " short short" * (n % 6 == 0),
            "aa",
            "s",
        )
        for n in range(12)
    ]
    rows += [(12, "short", "bb", "s")]
    term_counts = divergence.count_terms(
        documents(spark, rows, EXTRA_COLUMNS_DDL).repartitionByRange(3, "doc_id"),
        min_documents=3,
    )
    actual = term_counts.counts.join(term_counts.vocabulary, ["lang", "term"]).select(
        "spelling", "count"
    )
    assert dict(actual.collect()) == {"all": 24, "enough": 3}


def test_shares_are_exact_when_products_exceed_64_bits(spark):
    count, total = 10**15 + 1, 3 * 10**15 + 7
    term_counts = divergence.TermCounts(
        spark.sql("SELECT 'aa' AS lang, 0 AS term, 'x' AS spelling"),
        spark.sql(f"SELECT 'aa' AS lang, 'big' AS source, 0 AS term, {count} AS count"),
        spark.sql(
            f"SELECT 'aa' AS lang, 'big' AS source, {total} AS total, 2L AS terms, {9 * total} AS lang_total"
        ),
    )
    p, q = (10**9 * (count + 5) // (size + 10) for size in (total, 9 * total))
    assert divergence.find_overrepresented_terms(term_counts).first().value == p - q


def test_empty_input_produces_empty_audit(spark):
    assert (
        divergence.audit(
            divergence.count_terms(documents(spark, [], EXTRA_COLUMNS_DDL))
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, medium_market):
    docs = duckdb.read_parquet(f"{medium_market}/documents.parquet")
    expected = docs.query("documents", jobs.SOURCE_DIVERGENCE_SQL).to_arrow_table()
    assert_same_rows(jobs.source_divergence(spark, medium_market), expected)
