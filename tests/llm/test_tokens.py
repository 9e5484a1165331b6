"""Tests token encoding, counting and storage against the tokenizers library on unsplit texts. All texts are synthetic."""

import json
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc

from tallyward.llm.token_counts import count_tokens
from tallyward.llm.token_store import read_token_store, write_token_store
from tallyward.llm.tokenizing import MemoCache, Vocabulary, resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    prose,
    table,
    token_ids,
    with_null_and_duplicate_ids,
)
from tests.support import jobs

NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u180e\u0301éèßΣİa1.,'s東🙂",
    "  ",
    "<|endoftext|>",
    "'ll",
]
TEXTS = dict(
    enumerate(
        [
            *(prose(seed, seed) for seed in range(1, 60)),
            *EDGE_CASE_TEXTS,
            prose(0, 90_000),
        ],
        -5,
    )
)


@pytest.mark.parametrize("name", NAMES)
def test_chunked_encoding_matches_full_text_encoding(name):
    vocabulary = Vocabulary(Path(resolve_vocabulary_path(name)).read_text())

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(),
            min_size=1,
        )
    )
    def check_encoding(texts):
        expected = [token_ids(text, name) for text in texts]
        ids, counts = vocabulary.encode(pa.array(texts))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )
        pre_tokens, _ = vocabulary.pre_tokenize(pa.array(texts))
        assert sum(vocabulary.count_pieces(pre_tokens).to_pylist()) == len(ids)

    check_encoding()


def test_skips_chunking_when_it_would_change_tokenization():
    tokenizer_config = json.loads(Path(resolve_vocabulary_path(NAMES[0])).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = Vocabulary(json.dumps(tokenizer_config)).encode(pa.array(["one\ntwo"]))
    assert ids.tolist() == token_ids(" one\ntwo")


def test_full_cache_evicts_newest_entries_and_returns_correct_values():
    cache_misses = []

    def split_into_chars(keys):
        cache_misses.extend(keys)
        return pa.array([list(key) for key in keys], pa.list_(pa.string()))

    cache = MemoCache(split_into_chars, limit=500)
    for n_keys in (1, 100, 100):
        keys = [str(i) for i in range(n_keys)]
        assert cache.look_up(pa.array(keys)).to_pylist() == [list(key) for key in keys]
    assert cache_misses.count("0") == 1 and 150 < len(cache_misses) < 199


@pytest.mark.parametrize(
    ("name", "most_broadcast"), [(NAMES[1], 0), (NAMES[1], 12), (NAMES[0], 100_000)]
)
def test_token_counts_match_encoded_lengths(spark, name, most_broadcast):
    counts_df = count_tokens(
        table(spark, with_null_and_duplicate_ids(TEXTS)),
        resolve_vocabulary_path(name),
        most_broadcast,
    )
    expected = {
        doc_id: (len((text or "").encode()), len(token_ids(text, name)))
        for doc_id, text in TEXTS.items()
    }
    assert index_by_id(counts_df, "n_bytes", "n_tokens") == expected


def test_token_store_round_trip_preserves_ids_and_order(spark, out):
    with jobs.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            table(spark, with_null_and_duplicate_ids(TEXTS)[::-1]),
            out,
            resolve_vocabulary_path(NAMES[0]),
            end_id=2,
        )
    ids = [[*token_ids(text), 2] for text in TEXTS.values()]
    expected = dict(
        zip(TEXTS, zip(accumulate(map(len, ids), initial=0), map(len, ids), ids))
    )
    assert (
        index_by_id(read_token_store(spark, out), "start", "n_tokens", "token_ids")
        == expected
    )

    files = sorted(Path(out, "documents").glob("*.orc"))
    assert len(files) > 1
    assert [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ] == sorted(TEXTS)
    with pytest.raises(Exception, match="already exists"):
        write_token_store(
            table(spark, []), out, resolve_vocabulary_path(NAMES[0]), end_id=2
        )


def test_point_lookup_scans_one_row_group_and_bloom_filter_skips_missing_ids(
    spark, out
):
    documents_df = table(spark, [(2 * i, prose(i, 40)) for i in range(12_000)])
    write_token_store(
        documents_df,
        out,
        resolve_vocabulary_path(NAMES[0]),
        end_id=2,
        stripe_bytes=100_000,
    )
    assert (
        max(orc.ORCFile(file).nstripes for file in Path(out, "documents").glob("*.orc"))
        > 1
    )
    assert "EqualTo(doc_id,5000)" in jobs.get_physical_plan(
        read_token_store(spark, out).filter("doc_id = 5000")
    )

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(f"{out}/documents").filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    assert min(count_scanned_rows(doc_id) for doc_id in (5001, 5003, 5005)) == 0
