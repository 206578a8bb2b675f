"""Tests for line- and passage-level deduplication."""

import unicodedata
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size

from collabgraph.llm.queries import deduplicate_corpus_text
from collabgraph.llm.repeats import TextSegmenter, remove_duplicate_spans
from tests.helpers import assert_same_rows
from tests.llm.samples import make_documents, make_prose, read_parquet_rows

FOOTER = "All rights are reserved here"


def remove_repeats_sequentially(docs) -> dict:
    seen, results = set(), {}
    short_lines = {doc: list(TextSegmenter().short_lines(doc[1] or "")) for doc in docs}
    doc_freqs = Counter(
        normalized
        for lines in short_lines.values()
        for normalized in {line[2] for line in lines}
    )
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        removed_offsets = set()
        frequent_lines = [
            line
            for line in short_lines[doc_id, text]
            if doc_freqs[line[2]] >= TextSegmenter().min_short_line_docs
        ]
        for start, end, normalized in [
            *TextSegmenter().of(text or ""),
            *frequent_lines,
        ]:
            removed_offsets.update(range(start, end) if normalized in seen else ())
            seen.add(normalized)
        results[doc_id, text] = text and "".join(
            char for i, char in enumerate(text) if i not in removed_offsets
        ), len(removed_offsets)
    return results


def test_deduplication_matches_sequential_reference(spark, corpus):
    docs = read_parquet_rows(corpus, "documents", "doc_id", "text")
    expected = remove_repeats_sequentially(docs)
    assert_same_rows(
        deduplicate_corpus_text(spark, corpus).drop("removed_spans"),
        [(doc[0], *expected[doc]) for doc in docs],
    )


def test_matches_normalized_lines_and_reports_original_offsets(spark):
    docs = [
        (2, "😀 one\nALL  rights are ｒeserved here \nYes."),
        (1, f"{FOOTER}\nYes.\n{FOOTER}"),
    ]
    docs += [(3, None), (4, "")]
    deduped = remove_duplicate_spans(make_documents(spark, docs).repartition(3)).select(
        "doc_id", "text", "removed.start", "removed.end"
    )
    expected = [(1, f"{FOOTER}\nYes.\n", [34], [62]), (2, "😀 one\nYes.", [6], [37])]
    assert_same_rows(deduped, [*expected, (3, None, [], []), (4, "", [], [])])


def test_deduplicates_short_line_shared_by_ten_documents(spark):
    docs = [
        (doc_id, f"Page {doc_id}\n\nAll rights reserved.\nYes.") for doc_id in range(9)
    ]
    docs += [docs[0], (None, "ALL  rights reserved.\n\nAll rights reserved.")]
    deduped = remove_duplicate_spans(make_documents(spark, docs).repartition(5)).select(
        "doc_id", "text"
    )
    expected = [(doc_id, f"Page {doc_id}\n\nYes.") for doc_id in range(1, 9)]
    assert_same_rows(deduped, [docs[0], docs[0], *expected, (None, "\n")])


def test_line_length_uses_character_count_for_unspaced_scripts(spark):
    text = "本网站保留所有权利\nสงวนลิขสิทธิ์ทั้งหมด\n是的\nÜbereinstimmung"
    deduped = remove_duplicate_spans(
        make_documents(spark, [(1, text), (2, text)])
    ).select("doc_id", "text")
    assert_same_rows(deduped, [(1, text), (2, "是的\nÜbereinstimmung")])


def test_removes_inline_duplicate_passage_and_keeps_incidental_repeats(spark):
    passage = f"{make_prose(1, 30)} It is. {make_prose(2, 30)}"
    prefix = f"{make_prose(3)} It is."
    suffix = make_prose(4)
    docs = make_documents(
        spark, [(1, f"{make_prose(5)} {passage}"), (2, f"{prefix} {passage} {suffix}")]
    )
    assert (
        remove_duplicate_spans(docs).where("doc_id = 2").first().text
        == f"{prefix} {suffix}"
    )
    assert (
        remove_duplicate_spans(docs, TextSegmenter(sentences=False))
        .where(size("removed") > 0)
        .isEmpty()
    )


def test_truncates_long_sentence_at_first_fully_duplicated_clause(spark):
    clauses = [make_prose(seed, 12).lower().replace(".", "") + "," for seed in range(6)]
    docs = make_documents(
        spark, [(1, " ".join(["Ann", *clauses])), (2, " ".join(["Bo", *clauses]))]
    )
    assert (
        remove_duplicate_spans(docs).where("doc_id = 2").first().text
        == f"Bo {clauses[0]} "
    )


def test_keeps_common_sentences_within_unique_text(spark):
    docs = [
        (
            doc_id,
            f"{make_prose(doc_id)} {make_prose(99, 20)} {make_prose(-doc_id - 50)}",
        )
        for doc_id in range(1, 4)
    ]
    assert_same_rows(
        remove_duplicate_spans(make_documents(spark, docs)).select("doc_id", "text"),
        docs,
    )


def test_fully_removes_duplicates_in_short_lines_or_unspaced_text(spark):
    multiline = make_prose(1).replace(" ", "\n")
    unspaced = "".join(f"漢{i}字。" for i in range(30))
    docs = make_documents(
        spark,
        [
            (1, make_prose(1)),
            (2, multiline),
            (3, f"一。{unspaced}"),
            (4, f"二。{unspaced}三"),
        ],
    )
    deduped = remove_duplicate_spans(docs).where("doc_id IN (2, 4)")
    assert_same_rows(deduped.select("doc_id", "text"), [(2, ""), (4, "二。三")])


def test_keeps_first_run_of_periodic_text(spark):
    assert (
        remove_duplicate_spans(make_documents(spark, [(1, "la " * 240)])).first().text
        == "la " * TextSegmenter().min_run_words
    )


WORDS = st.builds(
    str.__add__,
    st.text("abé😀", min_size=1, max_size=3),
    st.sampled_from([""] * 12 + [",", "."]),
)
GUARANTEED_MATCH_WORDS = TextSegmenter().sure_words


@settings(deadline=None)
@given(
    st.lists(WORDS, min_size=GUARANTEED_MATCH_WORDS, max_size=GUARANTEED_MATCH_WORDS),
    *[st.lists(WORDS, max_size=30)] * 4,
)
def test_long_duplicate_passages_share_a_segment_in_any_context(
    passage, prefix_a, suffix_a, prefix_b, suffix_b
):
    texts = (
        " ".join(prefix_a + passage + suffix_a),
        "\n".join(prefix_b + passage + suffix_b).upper(),
    )
    segments_a, segments_b = (
        {normalized for _, _, normalized in TextSegmenter().of(text)} for text in texts
    )
    assert segments_a & segments_b


@settings(deadline=None)
@given(st.text("aÉﬁ¨.,。，😀 \t\r\n\u3000"))
def test_segment_matches_normalized_text_at_its_offsets(text):
    def normalize(value: str) -> str:
        return "".join(
            unicodedata.normalize("NFKC", value).casefold().replace("。", ".").split()
        )

    segments = TextSegmenter(min_line_words=1, min_run_words=2, max_piece_words=3).of(
        text
    )
    assert all(
        normalize(text[start:end]) == normalize(normalized.decode())
        for start, end, normalized in segments
    )


def test_keeps_top_ranked_of_many_duplicates(spark):
    ranks = {700: 1, 900: 1, 5: 2}
    docs = make_documents(
        spark,
        [(doc_id, FOOTER, None, None, ranks.get(doc_id)) for doc_id in range(3000)],
    )
    non_empty_docs = remove_duplicate_spans(docs.repartition(7), rank="n_chars").where(
        "text != ''"
    )
    assert_same_rows(non_empty_docs.select("doc_id"), [(700,)])


def test_preserves_extra_columns_with_conflicting_names(spark):
    extra_columns = dict.fromkeys(
        ["key", "row", "spans", "cut", "rank", "start", "removed"], lit("mine")
    )
    actual = (
        remove_duplicate_spans(
            make_documents(spark, [(1, FOOTER), (2, FOOTER)]).withColumns(extra_columns)
        )
        .where("doc_id = 2")
        .first()
    )
    assert (actual.text, actual.key, actual.row, actual.spans, actual.removed) == (
        "",
        "mine",
        "mine",
        "mine",
        [(0, len(FOOTER))],
    )
