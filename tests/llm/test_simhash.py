"""Test SimHash clustering against brute-force pairwise comparison, and the Golay bucket keys it uses."""

import random
import re
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from collabgraph.llm import hamming_groups
from collabgraph.llm.golay import GolayDecoder
from collabgraph.llm.queries import find_near_duplicate_groups
from collabgraph.llm.simhash import NearDuplicateDetector
from tests.brute_force import group_by, islands, build_adjacency
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.samples import make_documents, make_prose, read_parquet_rows


def simhash(text: str) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_by_brute_force(fingerprints, max_distance: int) -> list[set]:
    adjacency = build_adjacency(
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    )
    return islands(adjacency, fingerprints)


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    docs = [
        (doc_id, simhash(text or ""))
        for doc_id, text in read_parquet_rows(corpus, "documents", "doc_id", "text")
    ]
    expected = []
    for cluster in cluster_by_brute_force({fingerprint for _, fingerprint in docs}, 2):
        members = [doc for doc in docs if doc[1] in cluster]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        ]
    assert_same_rows(find_near_duplicate_groups(spark, corpus), expected)


def test_words_within_two_bits_share_a_codeword_in_every_coset():
    decoder, words = GolayDecoder(), np.arange(2048)
    codewords = decoder.nearby(words)
    assert set(codewords.lengths) == {1, 6}
    for mask_a, mask_b in combinations([0, *(1 << bit for bit in range(23))], 2):
        flipped_codewords = decoder.nearby(words ^ mask_a ^ mask_b)
        shared = np.intersect1d(
            codewords.owners() << 12 | codewords.values,
            flipped_codewords.owners() << 12 | flipped_codewords.values,
        )
        assert len(np.unique(shared >> 12)) == len(words)


@pytest.mark.parametrize("max_distance, max_bucket", [(2, 1024), (2, 40), (5, 1024)])
def test_clustering_is_exact_with_skewed_buckets_and_chains(
    spark, max_distance, max_bucket
):
    rng, fingerprints = random.Random(0), []
    for _ in range(60):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(10):
            flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 1))
            fingerprints.append(
                fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits)
            )
    fingerprints += [
        fingerprints[0] ^ sum(1 << bit for bit in rng.sample(range(40, 64), 5))
        for _ in range(500)
    ]
    fingerprints = {value - 2**63 for value in fingerprints}

    df = make_df(spark, [(value,) for value in fingerprints], "fingerprint long")
    clusters = group_by(
        collect_rows(hamming_groups.cluster_fingerprints(df, max_distance, max_bucket)),
        lambda row: row[1],
    )
    expected = [
        cluster
        for cluster in cluster_by_brute_force(fingerprints, max_distance)
        if len(cluster) > 1
    ]
    assert sorted(
        sorted(value for value, _ in cluster) for cluster in clusters.values()
    ) == sorted(map(sorted, expected))


def test_small_input_uses_distributed_connected_components(spark, monkeypatch):
    monkeypatch.setattr(
        hamming_groups,
        "component_labels",
        component_labels_spy := Mock(wraps=hamming_groups.component_labels),
    )
    labels = hamming_groups.cluster_fingerprints(
        make_df(spark, [(0,), (3,), (15,), (-1,)], "fingerprint long"), 2
    )
    assert_same_rows(labels, [(0, 0), (3, 0), (15, 0)])
    component_labels_spy.assert_called_once()


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    long_text = make_prose(1, 5000)
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (None, long_text.upper()),
        (7, make_prose(2)),
        (7, make_prose(2)),
        (8, None),
        (6, " "),
    ]
    docs = make_documents(spark, [*rows, (None, make_prose(3))])
    docs = docs.withColumns(
        dict.fromkeys(["key", "row", "salt", "first", "fingerprint"], lit("mine"))
    )
    expected = [
        (*row, "mine") for row in (rows[1], rows[3], rows[6], (None, make_prose(3)))
    ]
    assert_same_rows(
        NearDuplicateDetector().keep_one(docs).select("doc_id", "text", "fingerprint"),
        expected,
    )


def test_texts_are_shuffled_once(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    NearDuplicateDetector().keep_one(
        make_documents(spark, [(1, make_prose(1)), (2, make_prose(2))])
    ).explain("formatted")
    shuffle_inputs = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: hashpartitioning", capsys.readouterr().out
    )
    assert (
        sum("row#" in columns or "text#" in columns for columns in shuffle_inputs) == 1
    )
